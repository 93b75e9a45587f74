"""Reference SQL definitions of the queries.

Most queries have a ``.sql`` file of the same name next to their module. It defines the expected
result in DuckDB SQL, written for clarity rather than scale, and the tests compare the Spark
implementation against it. Any statement may use the shared CTEs in ``operators/facts.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).parent / "operators" / "facts.sql"


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs so that the statement can run against the twelve raw tables."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"


def sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a query with default parameters, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
