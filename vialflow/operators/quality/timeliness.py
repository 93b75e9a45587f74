"""Dose reporting delay metrics. These require the raw log, which has the ingestion timestamps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    try_divide,
    when,
)

from vialflow import defaults
from vialflow.functions.values import all_not_null
from vialflow.operators.sequences import running_total
from vialflow.schema import DOSES, RECEIVED_AT
from vialflow.sources.tables import Source, Tables, open_tables


def reporting_delay(
    spark: SparkSession, source: Source, late_after_days: int = 7
) -> DataFrame:
    """Summarise dose reporting delays per station, to show how reliable recent counts are.

    Delay is measured to the date a dose was first received, so resubmissions do not affect it.

    Returns ``station, dose_count, late_doses, mean_delay, max_delay``, with delays in days.
    """
    return (
        _dose_delays(open_tables(spark, source))
        .groupBy("station")
        .agg(
            count("*").alias("dose_count"),
            count_if(col("delay") > late_after_days).alias("late_doses"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def dose_nowcast(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.AS_OF,
    open_days: int = 60,
) -> DataFrame:
    """Estimate final dose counts for recent days from records received by the end of ``as_of``.

    Days at least ``open_days`` old are treated as settled. Their cumulative delay distribution
    gives the expected completeness at each age, and each open day's count is divided by it.

    Returns ``held_on, reported, completeness, estimated`` for each open day with reports; the
    last two are null if no day is settled.
    """
    age = datediff(lit(as_of), "held_on")
    is_settled = age >= open_days
    # Group settled doses by delay and open doses by age, using a shared "days" column.
    daily_counts = (
        _dose_delays(open_tables(spark, source))
        .filter((age >= 0) & (col("delay") <= age))
        .groupBy(when(is_settled, col("delay")).otherwise(age).alias("days"))
        .agg(
            count_if(is_settled).alias("settled"),
            count_if(~is_settled).alias("reported"),
        )
    )
    total_settled = F.sum("settled").over(Window.partitionBy())
    return (
        daily_counts.select(
            date_sub(lit(as_of), "days").alias("held_on"),
            "reported",
            try_divide(running_total("settled", "days"), total_settled).alias(
                "completeness"
            ),
        )
        .filter(col("reported") > 0)
        .withColumn("estimated", try_divide("reported", "completeness"))
    )


def _dose_delays(tables: Tables) -> DataFrame:
    """Return each dose with its ``delay``, the days from administration to first receipt."""
    return (
        tables["doses"]
        .filter(all_not_null(DOSES.key))
        .groupBy(*DOSES.key)
        .agg(datediff(F.min(RECEIVED_AT), "held_on").alias("delay"))
    )
