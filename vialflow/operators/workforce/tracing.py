"""Contact tracing for a single worker. Periods include ``start`` and exclude ``end``."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from vialflow import defaults
from vialflow.functions.dates import in_period, weekday_name
from vialflow.operators import facts
from vialflow.operators.joins import lookup, semi_join
from vialflow.operators.workforce.rosters import SLOT_KEY, get_staffed_shifts
from vialflow.runtime import stage
from vialflow.sources.tables import Source, Tables, open_tables


def contact_trace(
    spark: SparkSession,
    source: Source,
    staff_id: str = defaults.TRACED_WORKER,
    start: date = defaults.TRACE_START,
    end: date = defaults.TRACE_END,
) -> DataFrame:
    """Find colleagues and patients at any of a worker's stations on any of their weekdays.

    Station and weekday are matched independently, which can produce false positives: a worker at
    station A on Monday and B on Friday also matches A on Friday. Use ``contact_trace_corrected``
    for exact matches.

    Returns ``person_id, name``.
    """
    return _find_contacts(
        open_tables(spark, source), staff_id, start, end, [["station"], ["weekday"]]
    )


def contact_trace_corrected(
    spark: SparkSession,
    source: Source,
    staff_id: str = defaults.TRACED_WORKER,
    start: date = defaults.TRACE_START,
    end: date = defaults.TRACE_END,
) -> DataFrame:
    """Find colleagues and patients at the same station on the same weekday as a worker.

    Returns ``person_id, name``.
    """
    return _find_contacts(open_tables(spark, source), staff_id, start, end, [SLOT_KEY])


def contact_chain(
    spark: SparkSession,
    source: Source,
    staff_id: str = defaults.TRACED_WORKER,
    start: date = defaults.TRACE_START,
    end: date = defaults.TRACE_END,
) -> DataFrame:
    """Find everyone a worker could have infected, following contacts transitively in date order.

    People are in contact when at the same station on the same date, and can transmit from the
    next day. The breadth-first search runs over (date, station) pairs rather than pairs of
    people, so its cost scales with the number of visits regardless of how crowded a station is.

    Returns ``person_id, reached_on, hops``: the earliest date and the minimum hop count across
    all chains that reach the person.
    """
    presence = stage(_build_presence(spark, open_tables(spark, source), start, end))
    hops = 1
    worker_presence = presence.filter(col("person_id") == staff_id)
    exposed = worker_presence.select(*facts.SESSION_KEY, lit(hops).alias("hops"))
    while not (frontier := exposed.filter(col("hops") == hops)).isEmpty():
        hops += 1
        reached = _find_later_gatherings(presence, frontier).withColumn(
            "hops", lit(hops)
        )
        exposed = stage(
            exposed.unionByName(reached)
            .groupBy(facts.SESSION_KEY)
            .agg(F.min("hops").alias("hops"))
        )
    return (
        lookup(
            presence.filter(col("person_id") != staff_id), exposed, facts.SESSION_KEY
        )
        .groupBy("person_id")
        .agg(F.min("held_on").alias("reached_on"), F.min("hops").alias("hops"))
    )


def get_visits(tables: Tables, start: date, end: date) -> DataFrame:
    """Return the period's dose records with their ``weekday``, without deduplicating."""
    records = facts.get_dose_records(tables).filter(in_period("held_on", start, end))
    return records.withColumn("weekday", weekday_name("held_on"))


def _find_contacts(
    tables: Tables,
    staff_id: str,
    start: date,
    end: date,
    join_keys: Sequence[Sequence[str]],
) -> DataFrame:
    """Find contacts by semi-joining to the worker's shifts on each of ``join_keys`` in turn.

    The worker's shifts and contacts are staged so that Spark sees their small size and broadcasts
    them, which avoids shuffling the fact and dimension tables.
    """
    worker_shifts = stage(
        tables["shifts"].filter(col("staff_id") == staff_id).distinct()
    )
    other_shifts = tables["shifts"].filter(col("staff_id") != staff_id)
    contacts = other_shifts.unionByName(
        get_visits(tables, start, end), allowMissingColumns=True
    )
    for join_key in join_keys:
        contacts = semi_join(contacts, worker_shifts, join_key)
    contacts = stage(contacts.select("staff_id", "patient_id").distinct())
    colleagues = semi_join(tables["staff"], contacts, "staff_id").select(
        "staff_id", "name"
    )
    patients = semi_join(tables["patients"], contacts, "patient_id").select(
        "patient_id", "name"
    )
    return colleagues.union(patients).toDF("person_id", "name").distinct()


def _build_presence(
    spark: SparkSession, tables: Tables, start: date, end: date
) -> DataFrame:
    """Build distinct ``person_id, held_on, station`` rows for registered workers and patients."""
    last_day = end - timedelta(days=1)
    first_week = (
        spark.range(0, min((end - start).days, 7), numPartitions=1)
        .select(date_add(lit(start), col("id").cast("int")).alias("first_on"))
        .withColumn("weekday", weekday_name("first_on"))
    )
    shift_dates = sequence("first_on", lit(last_day), lit(timedelta(weeks=1)))
    workers = lookup(get_staffed_shifts(tables), first_week, "weekday").select(
        col("staff_id").alias("person_id"),
        explode(shift_dates).alias("held_on"),
        "station",
    )
    patients = facts.filter_registered_patients(
        get_visits(tables, start, end).distinct(), tables
    ).select(col("patient_id").alias("person_id"), *facts.SESSION_KEY)
    return workers.unionByName(patients).distinct()


def _find_later_gatherings(presence: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the (date, station) pairs visited later by anyone present at a ``frontier`` pair."""
    carriers = (
        lookup(presence, frontier, facts.SESSION_KEY, "left_semi")
        .groupBy("person_id")
        .agg(F.min("held_on").alias("since"))
    )
    later_visits = lookup(presence, carriers, "person_id").filter(
        col("held_on") > col("since")
    )
    return later_visits.select(facts.SESSION_KEY)
