"""Temporal analysis of symptoms relative to the doses that may have caused them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    last,
    lit,
    struct,
    try_divide,
)

from vialflow import defaults
from vialflow.operators import facts
from vialflow.operators.joins import flag_events_in_window, lookup
from vialflow.sources.tables import Source, Tables, open_tables


def critical_case_doses(
    spark: SparkSession, source: Source, after: date = defaults.CRITICAL_AFTER
) -> DataFrame:
    """Return all doses from known batches for patients with a critical symptom after a date.

    Doses both before and after the diagnosis are included, as a starting point for investigation.

    Returns ``patient_id, batch_id, type_id, held_on, station``.
    """
    tables = open_tables(spark, source)
    recent_diagnoses = facts.get_diagnosis_records(tables).filter(
        col("diagnosed_on") > after
    )
    cases = (
        facts.filter_critical_symptoms(recent_diagnoses, tables)
        .select("patient_id")
        .distinct()
    )
    doses = facts.lookup_patient(facts.doses(tables), cases, tables, "left_semi")
    doses_with_batch = facts.with_batch(doses, tables)
    return doses_with_batch.select(
        "patient_id", "batch_id", "type_id", "held_on", "station"
    )


def symptom_onset(spark: SparkSession, source: Source, max_days: int = 42) -> DataFrame:
    """Count catalogued diagnoses by the days since the patient's most recent dose.

    A diagnosis is skipped if that dose has no known product or was more than ``max_days`` earlier.

    Returns ``type_id, symptom, days_after, reports``.
    """
    tables = open_tables(spark, source)
    doses = facts.with_batch(facts.get_daily_doses(tables), tables, "left").select(
        "patient_id",
        col("held_on").alias("day"),
        struct("held_on", "type_id").alias("dose"),
    )
    diagnoses = facts.filter_known_symptoms(facts.get_diagnoses(tables), tables).select(
        "patient_id", col("diagnosed_on").alias("day"), "symptom"
    )
    # Each patient partition has at most one dose and one row per catalogued symptom per day.
    # Dose rows have a null symptom, so they sort before same-day diagnoses.
    history_window = (
        Window.partitionBy("patient_id")
        .orderBy("day", asc_nulls_first("symptom"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        doses.unionByName(diagnoses, allowMissingColumns=True)
        .withColumn("dose", last("dose", ignorenulls=True).over(history_window))
        .select(
            "dose.type_id",
            "symptom",
            datediff("day", "dose.held_on").alias("days_after"),
        )
        .dropna()
        .filter(col("days_after") <= max_days)
        .groupBy("type_id", "symptom", "days_after")
        .agg(count("*").alias("reports"))
    )


def symptom_risk_windows(
    spark: SparkSession, source: Source, days: int = 14
) -> DataFrame:
    """Compare symptom occurrence in the ``days`` starting at a dose with the ``days`` before it.

    This is a self-controlled design: background illness is equally likely before and after a
    dose, so a ratio well above 1 suggests an adverse reaction.

    Returns ``type_id, symptom, followed, preceded, ratio``; both counts are numbers of doses.
    """
    tables = open_tables(spark, source)
    windows = _doses_with_known_product(tables).withColumn(
        "shift", explode(lit([0, -days]))
    )
    flagged = flag_events_in_window(
        windows,
        facts.filter_known_symptoms(facts.get_diagnosis_records(tables), tables),
        key="patient_id",
        start=date_add("held_on", "shift"),
        days=days,
        event_day="diagnosed_on",
        flag="reported",
        per=["symptom"],
    )
    return (
        flagged.filter("reported")
        .groupBy("type_id", "symptom")
        .agg(
            count_if(col("shift") == 0).alias("followed"),
            count_if(col("shift") < 0).alias("preceded"),
        )
        .withColumn("ratio", try_divide("followed", "preceded"))
    )


def batch_safety_signals(
    spark: SparkSession, source: Source, within_days: int = defaults.REACTION_DAYS
) -> DataFrame:
    """Score each batch by its post-dose critical symptom rate relative to its product's rate.

    The observed and expected counts are both smoothed by adding 0.5, so that a small batch with
    a single case does not dominate the ranking.

    Returns ``batch_id, type_id, dose_count, cases, expected, excess_ratio``.
    """
    tables = open_tables(spark, source)
    critical_diagnoses = facts.filter_critical_symptoms(
        facts.get_diagnosis_records(tables), tables
    )
    batch_counts = (
        with_reaction(
            _doses_with_known_product(tables), critical_diagnoses, within_days
        )
        .groupBy("batch_id", "type_id")
        .agg(count("*").alias("dose_count"), count_if("reacted").alias("cases"))
    )
    product_rates = batch_counts.groupBy("type_id").agg(
        (F.sum("cases") / F.sum("dose_count")).alias("rate")
    )
    expected_cases = col("dose_count") * col("rate")
    return lookup(batch_counts, product_rates, "type_id").select(
        *batch_counts.columns,
        expected_cases.alias("expected"),
        ((col("cases") + 0.5) / (expected_cases + 0.5)).alias("excess_ratio"),
    )


def with_reaction(
    doses: DataFrame, diagnoses: DataFrame, within_days: int
) -> DataFrame:
    """Add ``reacted``: whether the patient has a diagnosis 0 to ``within_days`` after the dose."""
    return flag_events_in_window(
        doses,
        diagnoses,
        key="patient_id",
        start=col("held_on"),
        days=within_days + 1,
        event_day="diagnosed_on",
        flag="reacted",
    )


def _doses_with_known_product(tables: Tables) -> DataFrame:
    return facts.with_batch(facts.doses(tables), tables).filter(
        col("type_id").isNotNull()
    )
