"""Usable stock as of a given date, compared with forecast demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when

from vialflow import defaults
from vialflow.functions.dates import in_period
from vialflow.functions.values import all_not_null
from vialflow.operators import facts
from vialflow.operators.joins import lookup
from vialflow.operators.supply.stock import with_doses_left
from vialflow.schema import TRANSPORTS
from vialflow.sources.tables import Source, Tables, open_tables

# Stock is tracked per station and product.
STOCK_KEY = ["station", "type_id"]


def days_of_cover(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.STOCKTAKE_DATE,
    history_days: int = defaults.DEMAND_HISTORY_DAYS,
) -> DataFrame:
    """Estimate how many days usable stock lasts per station and product at the recent usage rate.

    Returns ``station, type_id, usable_doses, recent_doses, days_of_cover`` wherever there is
    stock or recent usage; ``days_of_cover`` is null when there is no recent usage.
    """
    tables = open_tables(spark, source)
    return (
        get_usable_stock(tables, as_of)
        .unionByName(
            count_recent_doses(tables, as_of, history_days), allowMissingColumns=True
        )
        .groupBy(STOCK_KEY)
        .agg(
            F.sum("doses_left").alias("usable_doses"),
            F.sum("recent_doses").alias("recent_doses"),
        )
        .fillna(0)
        .withColumn(
            "days_of_cover", history_days * try_divide("usable_doses", "recent_doses")
        )
    )


def cold_storage_needs(
    spark: SparkSession, source: Source, as_of: date = defaults.STOCKTAKE_DATE
) -> DataFrame:
    """Aggregate usable doses by station and storage temperature range.

    Returns ``station, temp_min, temp_max, batch_count, usable_doses``; the range is null for
    stock whose product is unknown.
    """
    tables = open_tables(spark, source)
    return (
        lookup(
            get_usable_stock(tables, as_of), tables["vaccine_types"], "type_id", "left"
        )
        .groupBy("station", "temp_min", "temp_max")
        .agg(count("*").alias("batch_count"), F.sum("doses_left").alias("usable_doses"))
    )


def get_usable_stock(tables: Tables, as_of: date) -> DataFrame:
    """Return unexpired batches with ``doses_left`` at the start of ``as_of``, and their locations.

    A batch is at, or in transit (``under_way``) to, the destination of its latest departure. If
    it has not departed yet, it is at the origin of its first transport; with no transports, it is
    at its recorded station. A transport is in transit until its latest logged arrival, or
    indefinitely if no arrival is logged.
    """
    has_departed = col("departed_on") < as_of
    last_trip = F.max(
        when(has_departed, struct("departed_on", "arrived_on", "to_station"))
    )
    first_trip = F.min(struct("departed_on", "from_station"))
    batch_locations = (
        tables["transports"]
        .filter(all_not_null(TRANSPORTS.key))
        .groupBy(*TRANSPORTS.key)
        .agg(coalesce(F.max("arrived_on"), lit(date.max)).alias("arrived_on"))
        .groupBy("batch_id")
        .agg(last_trip.alias("last"), first_trip["from_station"].alias("origin"))
    )
    unexpired = tables["batches"].filter(
        (col("expires_on") >= as_of)
        & (col("made_on").isNull() | (col("made_on") < as_of))
    )
    return (
        with_doses_left(
            unexpired,
            facts.get_attended_sessions(tables).filter(col("held_on") < as_of),
        )
        .join(batch_locations, "batch_id", "left")
        .select(
            "batch_id",
            coalesce("last.to_station", "origin", "station").alias("station"),
            "type_id",
            "expires_on",
            "doses_left",
            (col("last.arrived_on") >= as_of).eqNullSafe(True).alias("under_way"),
        )
        .filter(all_not_null(STOCK_KEY) & (col("doses_left") > 0))
    )


def count_recent_doses(tables: Tables, as_of: date, history_days: int) -> DataFrame:
    """Count ``recent_doses`` per station and product in the ``history_days`` before ``as_of``."""
    is_recent = in_period("held_on", as_of - timedelta(days=history_days), as_of)
    return (
        facts.get_attended_sessions(tables)
        .filter(is_recent & col("type_id").isNotNull())
        .groupBy(STOCK_KEY)
        .agg(F.sum("attendees").alias("recent_doses"))
    )
