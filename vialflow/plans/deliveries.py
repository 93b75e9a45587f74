"""Incremental loads of the dose and transport logs from monthly deliveries."""

import re
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_format,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from vialflow.functions.dates import month_start
from vialflow.functions.values import all_not_null, row_to_json, sum_where
from vialflow.operators.joins import filter_matching_dates
from vialflow.operators.quality import rules
from vialflow.plans.target import Target
from vialflow.runtime import run_concurrently, stage
from vialflow.schema import DOSES, RECEIVED_AT, TRANSPORTS, Table
from vialflow.sources import files
from vialflow.sources.store import AppendTable, UpsertTable, table_path
from vialflow.sources.tables import Source, open_tables

_DELIVERY_NAME_PATTERN = re.compile(r"\d{4}-\d\d-\d\d-\d{6}-\d+")
_RECEIPT_COLUMNS = {
    "delivery_month": "date",
    "rows_read": "bigint",
    "rows_incomplete": "bigint",
    "rows_known": "bigint",
    "rows_repeated": "bigint",
    "rows_appended": "bigint",
    "table_rows": "bigint",
}
_TRANSPORT_COLUMNS = {
    **TRANSPORTS.columns,
    "arrival_received_at": "timestamp_ntz",
    "last_received_on": "date",
}


@dataclass(frozen=True)
class Delivery:
    """Raw log rows received in one month. ``name`` is the delivery's idempotency key."""

    name: str
    month: date
    rows: DataFrame

    @property
    def month_name(self) -> str:
        """The ``YYYY-MM`` name of the monthly parts, overwritten when the month gets new rows."""
        return self.month.isoformat()[:7]


def append_dose_deliveries(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the dose log to the ``doses`` table month by month, deduplicating by key.

    A rerun processes only new, changed or unfinished deliveries. If a month has gained rows, its
    new doses are appended and its quarantined rows and receipt are overwritten.

    Returns one receipt per delivery: ``delivery_month``, ``rows_read``, its breakdown into
    ``rows_incomplete, rows_known, rows_repeated, rows_appended``, and the resulting ``table_rows``.
    """
    destination = Target.at(spark, target)
    destination.create_tables(DOSES)
    deliveries = split_monthly_deliveries(open_tables(spark, source)["doses"])
    for delivery in deliveries:
        append_doses(delivery, destination)
    return _receipts_table(destination).read(
        delivery.month_name for delivery in deliveries
    )


def upsert_transports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the transport log into the ``moves`` table month by month, one row per transport.

    A transport is often reported without an arrival date at first, or resent with a different one.
    The most recently received arrival is kept, with ties broken by the later arrival date. A rerun
    processes only new, changed or unfinished deliveries.

    Returns the stored ``batch_id, to_station, from_station, departed_on, arrived_on,
    last_received_on``.
    """
    destination = Target.at(spark, target)
    for delivery in split_monthly_deliveries(open_tables(spark, source)["transports"]):
        merge_transports(delivery, destination)
    return (
        _transports_table(destination)
        .read()
        .select(*TRANSPORTS.key, "arrived_on", "last_received_on")
    )


def split_monthly_deliveries(log_df: DataFrame) -> list[Delivery]:
    """Split a raw log by the month in which rows were received, oldest first.

    The log is staged once, partitioned by month, so each delivery scans only its own partition.
    Names include the latest timestamp and the row count, so a month that gains rows is reprocessed.
    """
    by_month = stage(
        log_df.withColumn("month", month_start(RECEIVED_AT)), partition_by=["month"]
    )
    name_expr = concat_ws(
        "-", date_format(F.max(RECEIVED_AT), "yyyy-MM-dd-HHmmss"), count("*")
    )
    return [
        Delivery(name, month, by_month.filter(col("month") == month).drop("month"))
        for month, name in sorted(by_month.groupBy("month").agg(name_expr).collect())
    ]


def append_doses(delivery: Delivery, target: Target) -> None:
    """Append a delivery's new doses, quarantine its incomplete rows and write its receipt."""
    doses = target.table(DOSES)
    month = delivery.month_name
    if doses.has(delivery.name):
        return
    target.log.require_finished()

    # Only delivery parts are named by date. Parts from other loads count as earlier than them all.
    parts = doses.parts()
    current_or_later = [
        part
        for part in parts
        if _DELIVERY_NAME_PATTERN.fullmatch(part) and part > month
    ]
    earlier_doses = doses.read(part for part in parts if part not in current_or_later)
    stored = earlier_doses.withColumn("known", lit(True))
    stored = stored.union(doses.read(current_or_later).withColumn("known", lit(False)))

    key_cols = list(DOSES.key)
    is_known = col("known")
    key_counts = delivery.rows.groupBy(key_cols).agg(count("*").alias("copies"))
    key_counts = stage(
        key_counts.join(
            filter_matching_dates(stored, delivery.rows, "held_on"), key_cols, "left"
        )
    )
    is_new = all_not_null(key_cols) & ~is_known.eqNullSafe(True)
    receipt = key_counts.agg(
        lit(delivery.month).alias("delivery_month"),
        zeroifnull(F.sum("copies")).alias("rows_read"),
        sum_where("copies", ~all_not_null(key_cols)).alias("rows_incomplete"),
        sum_where("copies", is_known).alias("rows_known"),
        sum_where(col("copies") - 1, is_new).alias("rows_repeated"),
        count_if(is_new).alias("rows_appended"),
    ).withColumn(
        "table_rows", earlier_doses.agg(count("*")).scalar() + col("rows_appended")
    )
    outputs = [
        (target.quarantine(DOSES), _find_incomplete_rows(delivery, DOSES)),
        (_receipts_table(target), receipt),
    ]
    writes = {table.path: partial(table.append, df, month) for table, df in outputs}
    run_concurrently(target.spark, writes)
    # Write this part last because it serves as the delivery's commit marker.
    doses.append(
        key_counts.filter(all_not_null(key_cols) & is_known.isNull()), delivery.name
    )


def merge_transports(delivery: Delivery, target: Target) -> None:
    """Upsert a delivery's transports and quarantine rows with a null key column."""
    moves = _transports_table(target)
    marker_path = f"{target.location}/_merged_transports/{delivery.name}"
    if files.exists(target.spark, marker_path):
        return

    incoming = delivery.rows.filter(all_not_null(TRANSPORTS.key)).withColumns(
        {
            "arrival_received_at": when(
                col("arrived_on").isNotNull(), col(RECEIVED_AT)
            ),
            "last_received_on": to_date(RECEIVED_AT),
        }
    )
    merged = (
        filter_matching_dates(moves.read(), delivery.rows, "departed_on")
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*TRANSPORTS.key)
        .agg(
            F.max(struct("arrival_received_at", "arrived_on")).alias("arrival"),
            F.max("last_received_on").alias("last_received_on"),
            count(RECEIVED_AT).alias("delivered_rows"),
        )
        .filter(col("delivered_rows") > 0)
        .select(*TRANSPORTS.key, "arrival.*", "last_received_on")
    )
    moves.upsert(merged, moves.next_version())
    target.quarantine(TRANSPORTS).append(
        _find_incomplete_rows(delivery, TRANSPORTS), delivery.month_name
    )
    # If the job stops before writing the marker, a rerun repeats the merge, which is idempotent.
    files.touch(target.spark, marker_path)


def _receipts_table(target: Target) -> AppendTable:
    return AppendTable(
        target.spark, table_path(target.location, "dose_receipts"), _RECEIPT_COLUMNS
    )


def _transports_table(target: Target) -> UpsertTable:
    path = table_path(target.location, "moves")
    return UpsertTable(target.spark, path, _TRANSPORT_COLUMNS, TRANSPORTS.key)


def _find_incomplete_rows(delivery: Delivery, table: Table) -> DataFrame:
    return (
        delivery.rows.filter(~all_not_null(table.key))
        .groupBy(row_to_json(delivery.rows.columns).alias("record"))
        .agg(count("*").alias("copies"))
        .withColumns({"table_name": lit(table.name), "reason": lit(rules.MISSING)})
    )
