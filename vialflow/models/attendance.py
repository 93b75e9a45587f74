"""Session attendance forecasting."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    zeroifnull,
)

from vialflow import defaults
from vialflow.operators import facts
from vialflow.operators.joins import lookup
from vialflow.runtime import stage
from vialflow.sources.tables import Source, Tables, open_tables

_FEATURES = ["usual", "waited", "built_up", "planned"]
_RECENT_SESSIONS = 8
# Days since a station's previous session: the default for its first session, and the cap.
_DEFAULT_GAP_DAYS = 7
_MAX_GAP_DAYS = 28
# Minimal L2 regularisation to keep the fit well-defined when features are collinear.
_RIDGE = 1e-3


def attendance_forecast(
    spark: SparkSession, source: Source, train_before: date = defaults.TRAIN_BEFORE
) -> DataFrame:
    """Train on sessions before ``train_before`` and predict attendance from that date onwards.

    Features use only data available the evening before: the station's rolling average attendance,
    days since its last session, demand accumulated over that gap at the recent daily rate, and the
    session's share of its batch. The regression is fitted on a log scale, so one model covers
    stations of all sizes and a few high-attendance outliers do not skew it.

    Returns ``held_on, station, attendees, predicted``.
    """
    sessions = stage(_session_features(open_tables(spark, source)))
    features_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        sessions
    )
    train_df = features_df.filter(col("held_on") < train_before).withColumn(
        "label", log1p("attendees")
    )
    test_df = features_df.filter(col("held_on") >= train_before)
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", col("built_up"))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=_RIDGE)
            .fit(train_df)
            .transform(test_df)
        )
    predicted = greatest(expm1("prediction"), lit(0.0))
    return scored.select(*facts.SESSION_KEY, "attendees", predicted.alias("predicted"))


def _session_features(tables: Tables) -> DataFrame:
    # A station has one session per day, so the trailing window cannot leak same-day data.
    station_window = Window.partitionBy("station").orderBy("held_on")
    trailing_window = station_window.rowsBetween(-_RECENT_SESSIONS, -1)
    days_since_last = datediff("held_on", lag("held_on").over(station_window))
    gap_days = least(
        coalesce(days_since_last, lit(_DEFAULT_GAP_DAYS)), lit(_MAX_GAP_DAYS)
    )

    sessions = facts.get_sessions(tables)
    planned_rates = (
        sessions.withColumn("gap", gap_days)
        .groupBy("batch_id")
        .agg(F.sum("gap").alias("days"))
        .join(tables["batches"].filter(col("amount") > 0), "batch_id")
        .select("batch_id", (col("amount") / col("days")).alias("planned_pace"))
    )
    history = (
        sessions.join(facts.count_attendees(tables), facts.SESSION_KEY, "left")
        .withColumns({"attendees": zeroifnull("attendees"), "gap": gap_days})
        .withColumn("usual", avg(log1p("attendees")).over(trailing_window))
        .withColumn(
            "pace",
            F.sum("attendees").over(trailing_window)
            / F.sum("gap").over(trailing_window),
        )
    )
    # Fall back to the plan for new stations, and to history for sessions without a batch.
    demand, planned = (
        log1p(col(rate_col) * col("gap")) for rate_col in ("pace", "planned_pace")
    )
    features = {
        "usual": coalesce("usual", planned),
        "waited": log("gap"),
        "built_up": coalesce(demand, planned),
        "planned": coalesce(planned, demand),
    }
    return (
        lookup(history, planned_rates, "batch_id", "left")
        .withColumns(features)
        .select(*facts.SESSION_KEY, "attendees", *_FEATURES)
        .fillna(0.0, _FEATURES)
    )
