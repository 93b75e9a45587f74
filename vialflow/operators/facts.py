"""Dose, session, transport and diagnosis facts, built from logs with duplicates and missing values.

The ``*_records`` functions only drop incomplete rows and need no shuffle. They are the cheaper
input for duplicate-insensitive aggregations such as ``min``. Do not use them in a shuffle join:
duplicate rows compress so well that Spark does not detect their key as skewed.
"""

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from vialflow.functions.dates import parse_free_text_date
from vialflow.functions.values import all_not_null
from vialflow.operators.joins import lookup
from vialflow.runtime import (
    estimate_partitions,
    run_concurrently,
    stage,
    stage_in_buckets,
)
from vialflow.schema import DIAGNOSES, DOSES, SESSIONS, TRANSPORTS, Table
from vialflow.sources.tables import Tables

SESSION_KEY = list(SESSIONS.key)
CRITICAL = 1

# Keys for optional precomputed facts in a ``Tables`` mapping.
_DOSES = "distinct doses"
_DIAGNOSES = "distinct diagnoses"
_SESSION_BATCHES = "session batches"
_DOSES_BY_SESSION = "doses by session"


def with_staged_facts(spark: SparkSession, tables: Tables) -> Tables:
    """Return the tables with doses, diagnoses and session batches staged for reuse across queries.

    Doses are repartitioned by session to deduplicate them and join their products. Doses,
    diagnoses and patients are then bucketed identically on ``patient_id``, so queries can group
    or join them by patient without a shuffle.
    """
    max_row_count = max(
        tables[name].count() for name in ("doses", "diagnoses", "patients")
    )
    num_partitions = estimate_partitions(spark, max_row_count)
    bucket_by_patient = partial(
        stage_in_buckets, key="patient_id", buckets=num_partitions
    )

    def stage_doses_by_session(batches: DataFrame) -> DataFrame:
        unique_doses = (
            get_dose_records(tables)
            .repartition(num_partitions, *SESSION_KEY)
            .distinct()
        )
        products = batches.select(*SESSION_KEY, "type_id").hint("merge")
        return stage(unique_doses.join(products, SESSION_KEY, "left"))

    def stage_distinct_diagnoses() -> DataFrame:
        records = get_diagnosis_records(tables)
        dates_parsed = dict(tables["diagnoses"].dtypes)["diagnosed_on"] == "date"
        return bucket_by_patient(
            records if dates_parsed else stage(records), distinct=True
        )

    jobs = {
        _SESSION_BATCHES: partial(stage, get_session_batches(tables)),
        _DOSES_BY_SESSION: stage_doses_by_session,
        _DOSES: bucket_by_patient,
        _DIAGNOSES: stage_distinct_diagnoses,
        "patients": partial(bucket_by_patient, tables["patients"]),
    }
    dependencies = {_DOSES_BY_SESSION: [_SESSION_BATCHES], _DOSES: [_DOSES_BY_SESSION]}
    staged = run_concurrently(spark, jobs, dependencies)
    staged_logs = {
        "doses": staged[_DOSES].drop("type_id"),
        "diagnoses": staged[_DIAGNOSES],
    }
    return ChainMap(staged_logs, staged, tables)


def lookup_patient(
    df: DataFrame, lookup_df: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Join on ``patient_id``, avoiding the ``lookup`` shuffle if the tables are bucketed."""
    if _DOSES in tables:
        return df.join(lookup_df.hint("merge"), "patient_id", how)
    return lookup(df, lookup_df, "patient_id", how)


def with_parsed_dates(df: DataFrame, table: Table) -> DataFrame:
    """Parse the table's free-text date columns, skipping any already parsed at load time."""
    for name in table.typed_dates:
        if dict(df.dtypes)[name] == "string":
            # Explode a single-element array so downstream filters do not each repeat the parse.
            df = df.withColumn(name, explode(array(parse_free_text_date(name))))
    return df


def filter_complete_rows(df: DataFrame, table: Table) -> DataFrame:
    """Select the schema columns and drop rows with nulls or unparseable dates.

    Supports streaming DataFrames.
    """
    parsed = with_parsed_dates(df, table).select(*table.columns)
    return parsed.filter(all_not_null(table.columns))


def get_dose_records(tables: Tables) -> DataFrame:
    """Return complete rows from the dose log, including duplicates."""
    return filter_complete_rows(tables["doses"], DOSES)


def doses(tables: Tables) -> DataFrame:
    """Return deduplicated doses, one row per patient, station and date."""
    return tables["doses"] if _DOSES in tables else get_dose_records(tables).distinct()


def get_doses_with_product(tables: Tables) -> DataFrame:
    """Return one row per dose with the ``type_id`` of its session's batch, or null if unknown."""
    if _DOSES in tables:
        return tables[_DOSES]
    return with_batch(doses(tables), tables, "left").select(*DOSES.columns, "type_id")


def get_daily_doses(tables: Tables) -> DataFrame:
    """Deduplicate doses by patient and date, keeping the minimum ``station``."""
    grouped = get_dose_records(tables).groupBy("patient_id", "held_on")
    return grouped.agg(F.min("station").alias("station"))


def count_attendees(tables: Tables) -> DataFrame:
    """Count ``attendees`` for each date and station with at least one dose."""
    unique_doses = (
        tables[_DOSES_BY_SESSION] if _DOSES_BY_SESSION in tables else doses(tables)
    )
    return unique_doses.groupBy(SESSION_KEY).agg(count("*").alias("attendees"))


def get_sessions(tables: Tables) -> DataFrame:
    """Deduplicate the session log by session key, keeping the minimum ``batch_id``."""
    valid_sessions = tables["sessions"].filter(all_not_null(SESSION_KEY))
    return valid_sessions.groupBy(SESSION_KEY).agg(F.min("batch_id").alias("batch_id"))


def get_session_batches(tables: Tables) -> DataFrame:
    """Return sessions that have a registered batch, joined with the batch columns."""
    if _SESSION_BATCHES in tables:
        return tables[_SESSION_BATCHES]
    batches = tables["batches"].withColumnRenamed("station", "recorded_station")
    return lookup(get_sessions(tables), batches, "batch_id")


def with_batch(df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add batch columns by joining on the session key (date and station)."""
    batches = get_session_batches(tables)
    if _SESSION_BATCHES in tables:
        # Force a sort-merge join: the staged files look small enough that every query would
        # otherwise broadcast them through the driver.
        batches = batches.hint("merge")
    return lookup(df, batches, SESSION_KEY, how)


def get_attended_sessions(tables: Tables) -> DataFrame:
    """Return sessions that have ``attendees`` and a registered batch, with the batch columns."""
    return with_batch(count_attendees(tables), tables)


def get_transport_records(tables: Tables) -> DataFrame:
    """Return complete rows from the transport log, including duplicates."""
    return filter_complete_rows(tables["transports"], TRANSPORTS)


def moves(tables: Tables) -> DataFrame:
    """Return deduplicated transports, one row per batch, origin, destination and dates."""
    return get_transport_records(tables).distinct()


def get_diagnosis_records(tables: Tables) -> DataFrame:
    """Return complete rows from the diagnosis log with parsed dates, including duplicates."""
    return filter_complete_rows(tables["diagnoses"], DIAGNOSES)


def get_diagnoses(tables: Tables) -> DataFrame:
    """Deduplicate diagnoses by patient, symptom and date, regardless of the raw date format."""
    return (
        tables[_DIAGNOSES]
        if _DIAGNOSES in tables
        else get_diagnosis_records(tables).distinct()
    )


def filter_registered_patients(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep rows whose ``patient_id`` exists in the ``patients`` table."""
    return lookup(
        df, tables["patients"].select("patient_id"), "patient_id", "left_semi"
    )


def filter_known_symptoms(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep rows whose ``symptom`` exists in the ``symptoms`` table."""
    return lookup(df, tables["symptoms"].select("symptom"), "symptom", "left_semi")


def filter_critical_symptoms(df: DataFrame, tables: Tables) -> DataFrame:
    """Keep rows whose ``symptom`` is marked as critical in the ``symptoms`` table."""
    critical_symptoms = tables["symptoms"].filter(col("criticality") == CRITICAL)
    return lookup(df, critical_symptoms.select("symptom"), "symptom", "left_semi")
