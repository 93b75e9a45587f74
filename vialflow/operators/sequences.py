"""Running totals and row indexes that avoid sorting a large table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from vialflow.runtime import stage

_TIE_BUCKETS = 1024


def running_total(
    value: Column | str, date_col: str, per: Sequence[str] = ()
) -> Column:
    """Return the cumulative sum of ``value`` up to and including each date.

    Expects one row per date within ``per``, so the number of dates bounds each partition's sort.
    """
    window = (
        Window.partitionBy(*per)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window)


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Prepend a unique, consecutive, zero-based index column.

    The DataFrame is staged to files, and each row's index is its position in its file plus the
    row count of the preceding files. Only the per-file counts are sorted, and the indexes are
    deterministic across task retries.
    """
    staged = stage(df).withColumns(
        {"_file": col("_metadata.file_name"), "_position": col("_metadata.row_index")}
    )
    row_counts = staged.groupBy("_file").agg(count("*").alias("_size"))
    file_offset = F.sum("_size").over(Window.orderBy("_file")) - col("_size")
    # Staging gives Spark the size statistics it uses to decide whether to broadcast the offsets.
    offsets = stage(row_counts.select("_file", file_offset.alias("_offset")))
    index = (col("_offset") + col("_position")).alias(name)
    return staged.join(offsets, "_file").select(index, *df.columns)


def with_preceding_sum(
    df: DataFrame,
    value: Column,
    *,
    per: Sequence[str],
    order: str,
    identity: str,
    name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within ``per``, excluding the current row.

    ``order`` is a low-cardinality column, such as a date. Ties are hashed into buckets by
    ``identity``, which must be unique within ``per``. Sums are computed within each bucket and
    then across bucket totals, so a group of any size is distributed across tasks.
    """
    bucket_key = [*per, order, "_bucket"]
    bucketed = df.withColumn("_bucket", pmod(xxhash64(identity), lit(_TIE_BUCKETS)))
    bucket_totals = bucketed.groupBy(bucket_key).agg(F.sum(value).alias("_total"))
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(*per).orderBy(order, "_bucket")
    )
    offsets = bucket_totals.select(
        *bucket_key, (cumulative_total - col("_total")).alias("_offset")
    )
    within_bucket_sum = F.sum(value).over(
        Window.partitionBy(bucket_key).orderBy(identity)
    )
    preceding_sum = (col("_offset") + within_bucket_sum - value).alias(name)
    # Avoid a broadcast: there can be one bucket per row, and the window needs this shuffle anyway.
    return bucketed.join(offsets.hint("merge"), bucket_key).select(
        *df.columns, preceding_sum
    )
