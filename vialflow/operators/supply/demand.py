"""Vaccine usage and demand metrics for sessions and stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, try_divide, unix_date

from vialflow.operators import facts
from vialflow.sources.tables import Source, open_tables


def session_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of its batch's full amount that each attended session used.

    Returns ``held_on, station, attendees, amount, utilisation``; ``utilisation`` is null when
    the batch amount is 0 or unknown.
    """
    return compute_utilisation(facts.get_attended_sessions(open_tables(spark, source)))


def demand_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the batch share to reserve per session: mean utilisation + 1 standard deviation.

    Returns one row of ``mean, stddev, estimate``, with nulls where there are too few sessions.
    """
    return reserve_share(session_utilisation(spark, source))


def station_rolling_doses(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily, rolling 7-day and prior 7-day dose counts per station, for days with doses.

    Returns ``station, held_on, day_doses, week_doses, prior_week_doses, growth``.
    """
    station_window = Window.partitionBy("station").orderBy(unix_date("held_on"))
    total_doses = F.sum("attendees")
    return (
        facts.count_attendees(open_tables(spark, source))
        .select(
            "station",
            "held_on",
            col("attendees").alias("day_doses"),
            total_doses.over(station_window.rangeBetween(-6, 0)).alias("week_doses"),
            total_doses.over(station_window.rangeBetween(-13, -7)).alias(
                "prior_week_doses"
            ),
        )
        .fillna({"prior_week_doses": 0})
        .withColumn("growth", try_divide("week_doses", "prior_week_doses"))
    )


def compute_utilisation(attended_sessions: DataFrame) -> DataFrame:
    """Derive ``session_utilisation`` from sessions with their ``attendees`` and ``amount``."""
    utilisation = try_divide("attendees", "amount").alias("utilisation")
    return attended_sessions.select(
        *facts.SESSION_KEY, "attendees", "amount", utilisation
    )


def reserve_share(utilisations: DataFrame) -> DataFrame:
    """Derive ``demand_estimate`` from the output of ``session_utilisation``."""
    mean = avg("utilisation")
    stddev = stddev_samp("utilisation")
    return utilisations.agg(
        mean.alias("mean"), stddev.alias("stddev"), (mean + stddev).alias("estimate")
    )
