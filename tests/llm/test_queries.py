"""Compare the Spark queries with their reference SQL files, executed in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from tests.support import SPARK_TYPES, assert_rows
from vialflow.cli import main
from vialflow.llm import queries
from vialflow.llm.__main__ import JOB_GROUPS

SQL_FILES = sorted(Path(queries.__file__).parent.glob("*.sql"))


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, small_data, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.read_parquet(f"{small_data}/{name}.parquet").create_view(name)
    expected = connection.execute(statement.read_text(encoding="utf-8"))
    columns = [(name, str(dtype)) for name, dtype, *_ in expected.description]

    actual_df = getattr(queries, statement.stem)(spark, small_data)
    assert actual_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_rows(actual_df, expected.fetchall())


def test_query_runs_from_cli(spark, small_data, tmp_path):
    main(["url_verdicts", small_data, "--save", f"{tmp_path}/verdicts"], JOB_GROUPS)
    pages_df = queries.read_table(spark, small_data, "pages")
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == pages_df.count()
