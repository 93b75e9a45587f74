"""Vaccination course completion: fully vaccinated patients and overdue doses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, min_by

from vialflow import defaults
from vialflow.operators import facts
from vialflow.operators.joins import lookup
from vialflow.runtime import stage
from vialflow.sources.tables import Source, Tables, open_tables


def fully_vaccinated(
    spark: SparkSession, source: Source, view: str = "fully_vaccinated"
) -> DataFrame:
    """Find patients whose dose count equals a product's requirement, joining sessions by date.

    Each dose joins to every session on its date, regardless of station, so the count is only
    correct when one station is open per day; ``fully_vaccinated_corrected`` joins on the full
    session key. The result is also registered as the temporary view ``view``.

    Returns ``patient_id, name, born_on, gender, vaccination_status``, where
    ``vaccination_status`` is the dose count.
    """
    tables = open_tables(spark, source)
    # Pre-aggregate sessions to avoid join fan-out across all stations open on the same day.
    # Staging gives Spark size statistics, so it can broadcast the counts and not shuffle the doses.
    sessions_per_day = stage(
        _sessions_with_required_doses(tables)
        .groupBy("held_on", "required_doses")
        .agg(count("*").alias("sessions"))
    )
    completed_courses = (
        lookup(facts.doses(tables), sessions_per_day, "held_on")
        .groupBy("patient_id", "required_doses")
        .agg(F.sum("sessions").alias("vaccination_status"))
        .filter(col("vaccination_status") == col("required_doses"))
    )
    result = _with_patient_details(completed_courses, tables)
    result.createOrReplaceTempView(view)
    return result


def fully_vaccinated_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Find patients with at least the required doses, joining on the full session key.

    Doses of products with the same requirement are counted together, so a mixed-product course
    can be complete.

    Returns ``patient_id, name, born_on, gender, vaccination_status``, where
    ``vaccination_status`` is the patient's highest dose count that meets its requirement.
    """
    tables = open_tables(spark, source)
    completed_courses = (
        lookup(
            facts.doses(tables),
            _sessions_with_required_doses(tables),
            facts.SESSION_KEY,
        )
        .groupBy("patient_id", "required_doses")
        .agg(count("*").alias("doses_had"))
        .filter(col("doses_had") >= col("required_doses"))
        .groupBy("patient_id")
        .agg(F.max("doses_had").alias("vaccination_status"))
    )
    return _with_patient_details(completed_courses, tables)


def overdue_next_doses(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.AS_OF,
    max_wait_days: int = 42,
) -> DataFrame:
    """Find registered patients with an incomplete course whose next dose is overdue.

    A dose is overdue when more than ``max_wait_days`` have passed since the previous one. The
    first dose's product determines the required dose count. Doses after ``as_of`` are ignored.

    Returns ``patient_id, type_id, required_doses, doses_had, last_on, days_waiting``.
    """
    tables = open_tables(spark, source)
    overdue_candidates = (
        facts.get_daily_doses(tables)
        .filter(col("held_on") <= as_of)
        .groupBy("patient_id")
        .agg(
            F.min("held_on").alias("held_on"),
            min_by("station", "held_on").alias("station"),
            count("*").cast("int").alias("doses_had"),
            F.max("held_on").alias("last_on"),
        )
        .withColumn("days_waiting", datediff(lit(as_of), "last_on"))
        .filter(col("days_waiting") > max_wait_days)
        .join(tables["patients"].select("patient_id"), "patient_id")
    )
    return (
        lookup(
            overdue_candidates, _sessions_with_required_doses(tables), facts.SESSION_KEY
        )
        .filter(col("doses_had") < col("required_doses"))
        .select(
            "patient_id",
            "type_id",
            "required_doses",
            "doses_had",
            "last_on",
            "days_waiting",
        )
    )


def _sessions_with_required_doses(tables: Tables) -> DataFrame:
    """Return sessions whose product has a non-null ``required_doses``."""
    requirements = tables["vaccine_types"].select("type_id", "required_doses").dropna()
    sessions = lookup(facts.get_session_batches(tables), requirements, "type_id")
    return sessions.select(*facts.SESSION_KEY, "type_id", "required_doses")


def _with_patient_details(statuses: DataFrame, tables: Tables) -> DataFrame:
    joined = tables["patients"].join(statuses, "patient_id")
    return joined.select(
        "patient_id", "name", "born_on", "gender", "vaccination_status"
    )
