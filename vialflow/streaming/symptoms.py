"""Streaming jobs that monitor symptoms in the diagnosis log.

Tables and checkpoints are stored under ``output``. Rerunning a job with the same ``output`` resumes
it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, date_sub, explode, lit, sequence

from vialflow import defaults
from vialflow.functions.dates import week_start
from vialflow.operators import facts
from vialflow.runtime import stage_in_buckets
from vialflow.schema import DIAGNOSES, DOSES
from vialflow.sources.tables import Source
from vialflow.streaming.jobs import (
    TriggerOptions,
    append_streams,
    open_streams,
    upsert_stream,
)
from vialflow.streaming.repeats import drop_nearby_duplicates


def stream_weekly_symptoms(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert weekly report counts for each catalogued symptom into ``live_weekly_symptoms``.

    Reports are grouped by diagnosis date, so a late-arriving report updates the week of its diagnosis.

    Returns the stored table with columns ``week_start, symptom, criticality, reports``.
    """
    tables = open_streams(spark, source, pace, DIAGNOSES)
    key_columns = ["week_start", "symptom"]
    weekly_counts = (
        drop_nearby_duplicates(
            facts.filter_known_symptoms(facts.get_diagnosis_records(tables), tables)
        )
        .distinct()
        .groupBy(week_start("diagnosed_on").alias("week_start"), "symptom")
        .agg(count("*").alias("reports"))
        .join(tables["symptoms"], "symptom", "left")
        .select(*key_columns, "criticality", "reports")
    )
    return upsert_stream(
        weekly_counts, "live_weekly_symptoms", key_columns, output, pace
    )


def stream_critical_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    within_days: int = defaults.REACTION_DAYS,
) -> DataFrame:
    """Append an alert to ``critical_alerts`` for each critical symptom up to ``within_days`` days after a dose.

    The patient must be registered when the job starts. The dose and diagnosis may arrive in either
    order, and duplicate records produce no additional alerts.

    Returns the stored table with columns ``patient_id, held_on, station, symptom, diagnosed_on, days_after``.
    """
    tables = open_streams(spark, source, pace, DOSES, DIAGNOSES)
    critical_diagnoses = drop_nearby_duplicates(
        facts.filter_critical_symptoms(facts.get_diagnosis_records(tables), tables)
    ).distinct()
    registered_patients = stage_in_buckets(
        tables["patients"].select("patient_id"), "patient_id"
    )
    # Unregistered patients get a null watched_days from the left join, so explode drops their rows.
    registered_patients = registered_patients.withColumn(
        "watched_days", lit(within_days)
    )
    # Explode each diagnosis into its candidate dose dates. The stream-stream join state is then
    # keyed by patient and date, so each row is compared only with matching rows.
    candidate_dose_dates = (
        critical_diagnoses.join(registered_patients, "patient_id", "left")
        .withColumn("days_after", explode(sequence(lit(0), "watched_days")))
        .withColumn("held_on", date_sub("diagnosed_on", "days_after"))
    )
    alerts = (
        drop_nearby_duplicates(facts.get_dose_records(tables))
        .distinct()
        .join(candidate_dose_dates, ["patient_id", "held_on"])
        .select(
            "patient_id", "held_on", "station", "symptom", "diagnosed_on", "days_after"
        )
    )
    return append_streams({"critical_alerts": alerts}, output, pace)["critical_alerts"]
