from datetime import date, datetime

import pytest

from tests.programmes import day
from tests.support import (
    create_raw_dataframes,
    assert_matches_definition,
    assert_rows,
    collect_tuples,
    sql_rows,
    stopping,
)
from vialflow.plans.deliveries import append_dose_deliveries, upsert_transports
from vialflow.plans.target import Target
from vialflow.schema import DOSES, TRANSPORTS
from vialflow.sources.store import AppendTable
from vialflow.sources.tables import open_tables


def match_may_partition(table_name):
    return (
        lambda table, df, partition: table_name in table.path and "2021-05" in partition
    )


def assert_incomplete_rows_are_quarantined(spark, target_path, table, source_dir):
    null_key_filter = " OR ".join(f"{name} IS NULL" for name in table.key)
    expected = sql_rows(
        source_dir, f"SELECT count(*) FROM {table.name} WHERE {null_key_filter}"
    )
    assert_rows(
        Target(spark, target_path).quarantine(table).read().groupBy().sum("copies"),
        expected,
    )


def test_dose_deliveries_resume_without_rewriting_existing_files(
    spark, messy_data, tmp_path
):
    target_path = str(tmp_path)
    with stopping(AppendTable, "append", match_may_partition("dose_receipts")):
        append_dose_deliveries(spark, messy_data, target_path)
    april_files = set(tmp_path.glob("doses.parquet/part=2021-04*/*.parquet"))

    for _ in range(2):
        receipts_df = append_dose_deliveries(spark, messy_data, target_path)
        assert_matches_definition(receipts_df, append_dose_deliveries, messy_data)

    assert april_files and all(path.exists() for path in april_files)
    assert_rows(
        open_tables(spark, target_path)["doses"], sql_rows(messy_data, "FROM dose")
    )
    assert_incomplete_rows_are_quarantined(spark, target_path, DOSES, messy_data)


@pytest.mark.parametrize(
    "job, table, row",
    [
        (append_dose_deliveries, DOSES, lambda code: (day("04-01"), "North", code)),
        (
            upsert_transports,
            TRANSPORTS,
            lambda code: (code, "North", "South", None, day("04-01")),
        ),
    ],
)
def test_reloading_month_with_new_rows_matches_full_load(
    spark, tmp_path, job, table, row
):
    received = [
        ("A", 4, 9),
        ("B", 5, 1),
        (None, 5, 2),
        ("A", 5, 20),
        ("C", 5, 30),
        ("C", 5, 30),
    ]
    records = [
        (*row(code), datetime(2021, *month_day)) for code, *month_day in received
    ]

    def load_batches(name, *batches):
        target = Target(spark, str(tmp_path / name))
        for rows in batches:
            result_df = job(
                spark, create_raw_dataframes(spark, {table.name: rows}), target.location
            )
        return result_df, target.table(table).read(), target.quarantine(table).read()

    for incremental_df, full_df in zip(
        load_batches("grown", records[:3], records), load_batches("at_once", records)
    ):
        assert_rows(incremental_df, collect_tuples(full_df))
    if table is DOSES:
        receipts_df = spark.read.parquet(
            f"{tmp_path}/grown/dose_receipts.parquet"
        ).drop("part")
        assert_rows(
            receipts_df,
            [(day("04-01"), 1, 0, 0, 0, 1, 1), (day("05-01"), 5, 1, 1, 1, 2, 3)],
        )


def test_dose_deliveries_handle_sentinel_and_null_dates(spark):
    sentinel_dates = [date.min, date.max]
    doses = [
        (held_on, "North", "P1", datetime(2021, m, 1))
        for held_on in sentinel_dates
        for m in (1, 2)
    ]
    doses.append((None, "North", "P1", datetime(2021, 3, 1)))
    receipts_df = append_dose_deliveries(
        spark, create_raw_dataframes(spark, {"doses": doses})
    )
    counts_df = receipts_df.select("rows_appended", "rows_known", "rows_incomplete")
    assert_rows(counts_df, [(2, 0, 0), (0, 2, 0), (0, 0, 1)])


def test_transport_upserts_are_resumable_and_idempotent(spark, messy_data, tmp_path):
    target_path = str(tmp_path)
    with stopping(AppendTable, "append", match_may_partition("quarantine")):
        upsert_transports(spark, messy_data, target_path)
    for _ in range(2):
        transports_df = upsert_transports(spark, messy_data, target_path)
        assert_matches_definition(transports_df, upsert_transports, messy_data)
    assert_incomplete_rows_are_quarantined(spark, target_path, TRANSPORTS, messy_data)


def test_stale_delivery_does_not_overwrite_correction(spark, tmp_path):
    def merge(arrived_on, month):
        row = (
            "B1",
            "North",
            "South",
            arrived_on,
            day("03-01"),
            datetime(2021, month, 9),
        )
        return upsert_transports(
            spark, create_raw_dataframes(spark, {"transports": [row]}), str(tmp_path)
        )

    merge(day("03-02"), month=4)
    merge(None, month=5)
    transports_df = merge(day("03-08"), month=3)
    assert_rows(
        transports_df.select("arrived_on", "last_received_on"),
        [(day("03-02"), day("05-09"))],
    )
