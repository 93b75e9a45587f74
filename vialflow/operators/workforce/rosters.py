"""Staff roster, session staffing and staff vaccination reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from vialflow import defaults
from vialflow.functions.dates import weekday_name
from vialflow.operators import facts
from vialflow.operators.joins import lookup, semi_join
from vialflow.schema import SHIFTS
from vialflow.sources.tables import Source, Tables, open_tables

# A slot is a (station, weekday) pair. Shifts recur weekly, so people sharing a slot are contacts.
SLOT_KEY = ["station", "weekday"]


def staff_on_duty(
    spark: SparkSession, source: Source, day: date = defaults.DUTY_DATE
) -> DataFrame:
    """List staff with a shift at their home station on ``day``, if it holds a session that day.

    Returns ``staff_id, name, phone, role, vaccinated, home_station``.
    """
    tables = open_tables(spark, source)
    sessions = tables["sessions"].filter(col("held_on") == day)
    shifts = (
        tables["shifts"].filter(col("weekday") == weekday_name(lit(day))).distinct()
    )
    duties = semi_join(shifts, sessions, "station").withColumnRenamed(
        "station", "home_station"
    )
    on_duty = semi_join(tables["staff"], duties, ["staff_id", "home_station"])
    return on_duty.select(
        "staff_id", "name", "phone", "role", "vaccinated", "home_station"
    )


def staff_by_role_and_weekday(
    spark: SparkSession,
    source: Source,
    role: str = defaults.ROLE,
    weekday: str = defaults.WEEKDAY,
) -> DataFrame:
    """List staff with the given ``role`` and a shift on ``weekday`` at any station.

    Returns ``staff_id, name, phone, vaccinated, home_station``.
    """
    tables = open_tables(spark, source)
    shifts = tables["shifts"].filter(col("weekday") == weekday)
    available_staff = semi_join(
        tables["staff"].filter(col("role") == role), shifts, "staff_id"
    )
    return available_staff.select(
        "staff_id", "name", "phone", "vaccinated", "home_station"
    )


def session_staffing(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each session's attendance with its roster to find unstaffed or overloaded sessions.

    Returns ``held_on, station, attendees, workers, doctors, attendees_per_worker``.
    """
    tables = open_tables(spark, source)
    staff_counts = (
        get_staffed_shifts(tables)
        .groupBy(SLOT_KEY)
        .agg(
            count("*").alias("workers"),
            count_if(col("role") == "doctor").alias("doctors"),
        )
    )
    sessions = (
        facts.get_sessions(tables)
        .join(facts.count_attendees(tables), facts.SESSION_KEY, "left")
        .withColumn("weekday", weekday_name("held_on"))
    )
    return (
        lookup(sessions, staff_counts, SLOT_KEY, "left")
        .select(*facts.SESSION_KEY, "attendees", "workers", "doctors")
        .fillna(0)
        .withColumn("attendees_per_worker", try_divide("attendees", "workers"))
    )


def staff_vaccination_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find staff whose ``vaccinated`` flag disagrees with the dose log, joined on personal ID.

    Returns ``staff_id, name, home_station, vaccinated, last_dose_on``; ``last_dose_on`` is null
    for staff flagged as vaccinated who have no dose record.
    """
    tables = open_tables(spark, source)
    latest_doses = (
        facts.get_dose_records(tables)
        .groupBy(col("patient_id").alias("staff_id"))
        .agg(F.max("held_on").alias("last_dose_on"))
    )
    return (
        tables["staff"]
        .join(latest_doses, "staff_id", "left")
        .filter((col("vaccinated") == 1) != col("last_dose_on").isNotNull())
        .select("staff_id", "name", "home_station", "vaccinated", "last_dose_on")
    )


def get_staffed_shifts(tables: Tables) -> DataFrame:
    """Return deduplicated shifts for registered workers, with each worker's ``role``."""
    shifts = facts.filter_complete_rows(tables["shifts"], SHIFTS).distinct()
    return lookup(shifts, tables["staff"].select("staff_id", "role"), "staff_id")
