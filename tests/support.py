"""Test helpers for building tables from rows and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vialflow.definitions import sql_definition, with_shared_ctes
from vialflow.runtime import build_session, create_literal_df
from vialflow.schema import TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def start_session(warehouse_dir):
    """Start a local SparkSession that logs only errors and keeps the working directory clean."""
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


def create_raw_dataframes(spark, rows_by_table):
    """Create DataFrames for the twelve raw tables; omitted tables are empty."""
    return {
        name: create_literal_df(spark, rows_by_table.get(name, []), table.raw_schema)
        for name, table in TABLES.items()
    }


def write_raw(data_dir, rows_by_table):
    """Write the twelve raw tables to ``data_dir`` as Parquet; omitted tables are empty."""
    for name in TABLES:
        add_raw_file(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def add_raw_file(data_dir, table_name, rows):
    """Append rows to a raw table as a single Parquet file."""
    fields = (field.split() for field in TABLES[table_name].raw_schema.split(", "))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def run_sql(data_dir, statement):
    """Run a self-contained SQL statement in DuckDB against the raw tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection.execute(statement)


def sql_rows(data_dir, statement):
    """Run a SQL statement that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, with_shared_ctes(statement)).fetchall()


def collect_tuples(df):
    """Collect a DataFrame's rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_rows(df, expected):
    """Assert that ``df`` has exactly these rows, in any order, comparing floats approximately."""

    def sort_key(row):
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    actual = sorted(collect_tuples(df), key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), Counter(map(repr, actual)) - Counter(
        map(repr, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row


def assert_matches_definition(df, query, data_dir):
    """Assert that ``df`` matches the schema and rows returned by the query's SQL definition."""
    result = run_sql(data_dir, sql_definition(query))
    columns = [(name, str(dtype)) for name, dtype, *_ in result.description]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_rows(df, result.fetchall())


def get_physical_plan(df):
    """Return the physical plan as text; after an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Override Spark session config inside the block and restore it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping(owner, method, when):
    """Patch a method to raise ``Stopped`` if ``when(*args)`` is true; expect the block to raise."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if when(*args):
            raise Stopped("Stopped")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
