"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    datediff,
    explode,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from vialflow.runtime import stage

# Size of the duplicate-key bitmap in 64-bit words (4 MB regardless of table size).
_BITMAP_WORDS = 1 << 19


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one or a few rows per join key.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits the skewed
    partitions of ``df`` across tasks. This skew join optimisation only applies if both sides read
    directly from the join's own shuffle and no downstream step reuses its partitioning, which is
    not the case next to an aggregation on the same key. Adding the key's hash to the join keys
    forces a dedicated shuffle and provides a numeric leading sort key.
    """
    join_keys = _as_list(on)
    left, right = (
        side.withColumn("_key_hash", F.hash(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def semi_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return rows whose join key exists in ``other``. Either side may have duplicate keys."""
    return lookup(df, _distinct_keys(other, on), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return rows whose join key does not exist in ``other``, including rows with a null key."""
    return lookup(df, _distinct_keys(other, on), on, "left_anti")


def filter_matching_dates(
    stored_df: DataFrame, df: DataFrame, date_col: str
) -> DataFrame:
    """Filter ``stored_df`` to the dates in ``df``, using Parquet statistics for data skipping.

    Only distinct dates are collected, so the list is bounded by the date range. They are cast to
    strings because PySpark cannot create a literal from a placeholder date before the year 1000.
    """
    dates = (
        df.select(date_col).distinct().select(col(date_col).cast("string")).collect()
    )
    return stored_df.filter(
        col(date_col).isin([date_str for (date_str,) in dates if date_str])
    )


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the rows with the maximum ``order_col`` value per key, including ties."""
    latest = df.groupBy(key).agg(F.max(order_col).alias(order_col))
    return lookup(df, latest, [key, order_col], "left_semi")


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those with a guaranteed unique key and possible duplicates.

    Only key hashes are shuffled. Duplicate hashes are recorded in a fixed-size broadcast bitmap.
    As with a Bloom filter, the false positive rate rises as the bitmap fills, so more unique rows
    are returned as possible duplicates. Nulls are treated as equal.
    """
    hashed = df.withColumn("_hash", xxhash64(*key))
    word_index = pmod(shiftright("_hash", 6), lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = hashed.groupBy("_hash").count().filter(col("count") > 1)
    bitmap = stage(
        duplicate_hashes.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    )
    probed = hashed.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    in_bitmap = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return probed.filter(~in_bitmap).select(df.columns), probed.filter(
        in_bitmap
    ).select(df.columns)


def flag_events_in_window(
    df: DataFrame,
    events: DataFrame,
    *,
    key: str,
    start: Column,
    days: int,
    event_day: str,
    flag: str,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add a ``flag`` column: whether the row's key has an event in ``[start, start + days)``.

    To avoid joining rows to individual events, events are pre-aggregated into date bins of
    ``days`` days. A window spans at most two adjacent bins, so only two dates need checking: the
    last event in the first bin and the first event in the second.

    With ``per``, events are also grouped by those columns. Each row is then returned once per
    group with an event in either bin, and dropped if there is none.
    """
    if days < 1:
        raise ValueError("a window lasts at least one day")

    def get_date_bin(date_col: Column | str) -> Column:
        return floor(unix_date(date_col) / days)

    event_date = col(event_day)
    bin_offset = col("_ahead")
    event_bins = (
        events.withColumn("_ahead", explode(lit([0, 1])))
        .groupBy(key, *per, (get_date_bin(event_date) - bin_offset).alias("_block"))
        .agg(
            F.max(when(bin_offset == 0, event_date)).alias("_last_here"),
            F.min(when(bin_offset == 1, event_date)).alias("_first_next"),
        )
    )
    has_event = (col("_last_here") >= start) | (datediff("_first_next", start) < days)
    how = "inner" if per else "left"
    return (
        lookup(
            df.withColumn("_block", get_date_bin(start)),
            event_bins,
            [key, "_block"],
            how,
        )
        .withColumn(flag, has_event.eqNullSafe(True))
        .drop("_block", "_last_here", "_first_next")
    )


def _distinct_keys(df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return df.select(_as_list(on)).distinct()


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
