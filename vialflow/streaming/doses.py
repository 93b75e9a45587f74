"""Streaming jobs that process the dose log.

Tables and checkpoints are stored under ``output``. Rerun with the same ``output`` to resume a job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, collect_set, count, get, size, sort_array

from vialflow.functions.values import all_not_null
from vialflow.operators import facts
from vialflow.operators.joins import filter_matching_dates
from vialflow.operators.supply.demand import compute_utilisation
from vialflow.runtime import stage
from vialflow.schema import DOSES
from vialflow.sources.tables import Source
from vialflow.streaming.jobs import (
    TriggerOptions,
    append_streams,
    open_streams,
    upsert_stream,
)
from vialflow.streaming.repeats import drop_nearby_duplicates


def stream_dose_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Write each dose exactly once to ``accepted_doses``, even if it is duplicated or late.

    Records missing a date, station or patient are written to ``quarantined_doses``.

    Returns the stored ``held_on, station, patient_id``.
    """
    tables = open_streams(spark, source, pace, DOSES)
    streams = {
        "accepted_doses": drop_nearby_duplicates(
            facts.get_dose_records(tables)
        ).distinct(),
        "quarantined_doses": tables["doses"].filter(~all_not_null(DOSES.key)),
    }
    return append_streams(streams, output, pace)["accepted_doses"]


def stream_session_utilisation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Compute session utilisation incrementally and upsert it into ``live_utilisation``.

    Sessions are staged in date order when the job starts, and each micro-batch reads only the
    dates on which attendance changed.

    Returns the stored ``held_on, station, attendees, amount, utilisation``.
    """
    tables = open_streams(spark, source, pace, DOSES)
    attendance = (
        drop_nearby_duplicates(facts.get_dose_records(tables))
        .distinct()
        .groupBy(facts.SESSION_KEY)
        .agg(count("*").alias("attendees"))
    )
    sessions = facts.get_session_batches(tables).select(*facts.SESSION_KEY, "amount")
    sessions = stage(sessions.orderBy("held_on", "station"))

    def add_utilisation(changes: DataFrame) -> DataFrame:
        changes = stage(changes)
        matching_sessions = filter_matching_dates(sessions, changes, "held_on")
        return compute_utilisation(changes.join(matching_sessions, facts.SESSION_KEY))

    return upsert_stream(
        attendance, "live_utilisation", facts.SESSION_KEY, output, pace, add_utilisation
    )


def stream_dose_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert each patient's dose dates into ``live_dose_status``, regardless of arrival order.

    Per-patient state is a set of distinct dates, so it is bounded by the number of calendar days.

    Returns the stored ``patient_id, dose_dates, first_on, second_on, last_on``.
    """
    statuses = (
        facts.get_dose_records(open_streams(spark, source, pace, DOSES))
        .groupBy("patient_id")
        .agg(sort_array(collect_set("held_on")).alias("dates"))
        .select(
            "patient_id",
            size("dates").alias("dose_dates"),
            get("dates", 0).alias("first_on"),
            get("dates", 1).alias("second_on"),
            array_max("dates").alias("last_on"),
        )
    )
    return upsert_stream(statuses, "live_dose_status", ["patient_id"], output, pace)
