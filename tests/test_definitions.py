"""Test that every query with a SQL definition returns the same result as that definition."""

import inspect

import pytest

from tests.support import assert_matches_definition, get_physical_plan, collect_tuples
from vialflow.catalogue import JOBS
from vialflow.definitions import sql_definition

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_definition(job)]

# Expected row counts on empty input; unlisted jobs return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "load_all_or_nothing": 12,
    "run_sql_reports": 9,
    "run_analytics": 15,
    "check_not_null": 49,
    "check_undeclared_links": 11,
    "column_profile": 49,
    "demand_estimate": 1,
    "reaction_risk_factors": 5,
}


def requires_only_source(job):
    parameters = inspect.signature(job).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "source"]


@pytest.mark.parametrize("data", ["messy_data", "small_data"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_query_matches_sql_definition(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    result_df = JOBS[name](spark, data_dir)

    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in get_physical_plan(result_df)
    assert_matches_definition(result_df.drop("row_index"), JOBS[name], data_dir)
    if "row_index" in result_df.columns:
        indexes = sorted(
            index for (index,) in collect_tuples(result_df.select("row_index"))
        )
        assert indexes == list(range(len(indexes)))


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if requires_only_source(job)]
)
def test_job_runs_on_empty_tables(spark, empty_data, name):
    assert len(JOBS[name](spark, empty_data).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
