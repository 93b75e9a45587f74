"""Test SQL and JDBC access. The database runs in-process; no server is started."""

import pytest

from tests.programmes import make_clean_dataset
from tests.support import assert_rows
from vialflow.operators.safety.frequency import symptom_frequency
from vialflow.plans.ad_hoc import query_tables
from vialflow.schema import TABLES

CLEAN_DOSES = [row[:3] for row in make_clean_dataset()["doses"]]


def test_every_table_is_queryable_with_sql(spark, tidy_data):
    statement = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {name}" for name in TABLES
    )
    row_counts = [(name, len(rows)) for name, rows in make_clean_dataset().items()]
    assert_rows(query_tables(spark, tidy_data, statement), row_counts)


def test_parameter_binding_prevents_sql_injection(spark, tidy):
    statement = "SELECT phone FROM stations WHERE station = :name"
    assert_rows(query_tables(spark, tidy, statement, {"name": "North"}), [("101",)])
    assert_rows(query_tables(spark, tidy, statement, {"name": "x' OR '1' = '1"}), [])
