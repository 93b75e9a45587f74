"""Test physical plan properties that cannot be verified from query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.programmes import day
from tests.support import get_physical_plan, settings
from vialflow.catalogue import JOBS
from vialflow.operators.coverage.courses import build_dose_histories
from vialflow.operators.workforce.tracing import get_visits
from vialflow.plans import reporting
from vialflow.runtime import stage_in_buckets
from vialflow.schema import TABLES
from vialflow.sources.tables import open_tables

FACT_FILE_PATTERN = re.compile(
    r"/(doses|diagnoses|transports|sessions|shifts)\.parquet"
)
FACT_JOIN_JOBS = """
    doses_by_country_and_month check_undeclared_links staff_on_duty session_staffing
    batches_misplaced session_batch_whereabouts expired_dose_recall route_transit_times
    stock_by_station station_stock_ledger days_of_cover fully_vaccinated_corrected
    overdue_next_doses dosing_errors coverage_by_age uptake_timeline_corrected symptom_frequency
    top_symptoms_by_gender critical_case_doses symptom_onset symptom_risk_windows
""".split()


@pytest.fixture(autouse=True)
def only_catalogues_are_small(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "4k",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, overrides):
        yield


def executed_plan(df):
    df.collect()
    return get_physical_plan(df)


def find_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if re.search(rf"FileScan.*/{table}\.parquet", line)
    ]


def get_children(node):
    return [node.children().apply(index) for index in range(node.children().size())]


def find_unaggregated_shuffled_scans(node, ancestor=None):
    """Return the table name of each fact scan that feeds a shuffle without prior aggregation."""
    name = node.nodeName()
    if name.startswith("Scan"):
        fact_match = FACT_FILE_PATTERN.search(node.simpleString(100))
        return [fact_match[1]] if fact_match and ancestor == "Exchange" else []
    if name.endswith(("Exchange", "Aggregate")):
        ancestor = name
    return [
        table
        for child in get_children(node)
        for table in find_unaggregated_shuffled_scans(child, ancestor)
    ]


def initial_plan(df):
    return df._jdf.queryExecution().executedPlan().initialPlan()


def test_naive_join_shuffles_unaggregated_fact_rows(spark, medium_data):
    tables = open_tables(spark, medium_data)
    joined_df = tables["doses"].join(tables["patients"], "patient_id")
    assert find_unaggregated_shuffled_scans(initial_plan(joined_df)) == ["doses"]


@pytest.mark.parametrize("name", FACT_JOIN_JOBS)
def test_fact_tables_are_aggregated_before_any_shuffle(spark, medium_data, name):
    assert (
        find_unaggregated_shuffled_scans(initial_plan(JOBS[name](spark, medium_data)))
        == []
    )


def test_visit_scan_uses_predicate_pushdown_and_column_pruning(spark, medium_data):
    visits_df = get_visits(open_tables(spark, medium_data), day("05-05"), day("05-15"))
    (scan,) = find_scans(get_physical_plan(visits_df), "doses")
    assert (
        "GreaterThanOrEqual(held_on,2021-05-05), LessThan(held_on,2021-05-15)" in scan
    )
    assert "received_at" not in scan


@pytest.mark.parametrize(
    "name", ["symptom_frequency", "batch_safety_signals", "symptom_onset"]
)
def test_fact_tables_are_scanned_once_and_dates_parsed_once(spark, medium_data, name):
    plan = executed_plan(JOBS[name](spark, medium_data))
    assert len(find_scans(plan, "doses")) == len(find_scans(plan, "diagnoses")) == 1
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1


def test_single_worker_contact_trace_uses_only_broadcast_joins(spark, medium_data):
    plan = get_physical_plan(
        JOBS["contact_trace_corrected"](spark, medium_data, end=day("05-06"))
    )
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"] * 2


def test_uptake_timeline_scans_doses_once_and_shuffles_them_three_times(
    spark, medium_data
):
    plan = executed_plan(JOBS["uptake_timeline"](spark, medium_data))
    assert len(find_scans(plan, "doses")) == 1
    histories_df = build_dose_histories(open_tables(spark, medium_data))
    assert count_shuffles_per_scan(initial_plan(histories_df), "doses") == [3]


def count_shuffles_per_scan(node, table):
    """Return the number of shuffles downstream of each scan of the table."""
    if node.nodeName().startswith("Scan"):
        return [0] if f"/{table}.parquet" in node.simpleString(100) else []
    child_counts = (
        count
        for child in get_children(node)
        for count in count_shuffles_per_scan(child, table)
    )
    return [count + (node.nodeName() == "Exchange") for count in child_counts]


def shuffled_bytes(node):
    name = node.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return shuffled_bytes(
            node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
        )
    node_bytes = (
        node.metrics().apply("shuffleBytesWritten").value() if name == "Exchange" else 0
    )
    return node_bytes + sum(map(shuffled_bytes, get_children(node)))


def test_approx_frequency_shuffles_fewer_bytes_than_exact(spark, large_data):
    def measure_shuffle_bytes(name):
        df = JOBS[name](spark, large_data)
        df.collect()
        return shuffled_bytes(df._jdf.queryExecution().executedPlan())

    assert measure_shuffle_bytes(
        "approx_symptom_frequency"
    ) < 0.7 * measure_shuffle_bytes("symptom_frequency")


@pytest.mark.parametrize(
    "name", ["run_sql_reports", "run_analytics", "load_with_quarantine"]
)
def test_multi_step_job_scans_each_raw_table_once(spark, tidy_data, monkeypatch, name):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    JOBS[name](spark, tidy_data)
    for table in TABLES if name.startswith("load") else ("doses", "diagnoses"):
        assert (
            sum(tidy_data in scan for plan in plans for scan in find_scans(plan, table))
            == 1
        ), table


def test_join_does_not_shuffle_bucketed_table(spark, medium_data):
    tables = open_tables(spark, medium_data)
    bucketed_df = stage_in_buckets(tables["patients"], "patient_id")
    assert (
        executed_plan(tables["doses"].join(bucketed_df, "patient_id")).count("Exchange")
        == 1
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def capture_write_plans(monkeypatch):
    """Capture the physical plan of each subsequent Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def shuffles_by_patient(plan):
    return re.findall(r"Exchange hashpartitioning\(.*(?:patient_id|person)#.*", plan)


def test_reports_do_not_shuffle_shared_facts_by_patient(spark, tidy_data, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    reporting.run_sql_reports(spark, tidy_data)
    assert sum("/results-" in path for path in plans) == 9
    assert shuffles_by_patient("\n".join(plans.values())) == []


def test_analytics_shuffle_only_long_histories_and_dose_counts(
    spark, tidy_data, monkeypatch
):
    plans = capture_write_plans(monkeypatch)
    reporting.run_analytics(spark, tidy_data)
    non_tracing_plans = [plan for plan in plans.values() if "staff_id" not in plan]
    pairs_plan, statuses_plan = filter(shuffles_by_patient, non_tracing_plans)
    assert (
        len(shuffles_by_patient(pairs_plan))
        == len(shuffles_by_patient(statuses_plan))
        == 1
    )
    assert re.search(r"Filter \(slice_start#\d+ > 0\)", pairs_plan)


def test_load_deduplicates_without_full_table_shuffle(spark, tidy_data, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    JOBS["load_with_quarantine"](spark, tidy_data)
    for table in ("patients", "doses", "diagnoses", "transports"):
        (plan,) = (
            plan for plan in plans.values() if f"{tidy_data}/{table}.parquet" in plan
        )
        assert "Exchange hashpartitioning" not in plan, table
