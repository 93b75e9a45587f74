"""Workforce-wide exposure metrics, computed without enumerating contact pairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lead,
    lit,
    sort_array,
    when,
)

from vialflow import defaults
from vialflow.functions.values import sum_where
from vialflow.operators import facts
from vialflow.operators.graphs import connected_components
from vialflow.operators.joins import lookup
from vialflow.operators.sequences import with_row_index
from vialflow.operators.workforce.rosters import SLOT_KEY, get_staffed_shifts
from vialflow.operators.workforce.tracing import get_visits
from vialflow.runtime import stage
from vialflow.sources.tables import Source, open_tables

_PERSON_KEY = ["person_id", "is_worker"]


def staff_exposure_counts(
    spark: SparkSession,
    source: Source,
    start: date = defaults.TRACE_START,
    end: date = defaults.TRACE_END,
) -> DataFrame:
    """Count the distinct colleagues, and patients in the period, sharing a slot with each worker.

    A self-join would be quadratic in the size of a slot. Instead, people are sorted and indexed
    by their slots, largest first, so a large slot maps to a few contiguous index ranges. A
    worker's contacts are the union of their slots' ranges, counted from the boundaries alone.

    Returns ``staff_id, colleagues_met, patients_met``.
    """
    tables = open_tables(spark, source)
    workers = get_staffed_shifts(tables).select("staff_id", lit(True), *SLOT_KEY)
    visits = get_visits(tables, start, end).select("patient_id", *SLOT_KEY).distinct()
    patients = facts.filter_registered_patients(visits, tables).select(
        "patient_id", lit(False), *SLOT_KEY
    )
    presence = stage(workers.union(patients).toDF(*_PERSON_KEY, *SLOT_KEY))
    indexed = with_row_index(
        _collect_shared_slots(presence).orderBy("is_worker", "slots", "person_id"),
        "place",
    )
    # Workers with the same slots have the same contacts, so count once per distinct roster.
    indexed_workers = indexed.filter("is_worker")
    rosters = stage(
        indexed_workers.groupBy("slots").agg(F.min("place").alias("roster"))
    )
    counts = rosters.join(
        _count_people_per_roster(rosters, _find_run_boundaries(indexed)), "roster"
    )
    exposure_counts = lookup(indexed_workers, counts, "slots").select(
        col("person_id").alias("staff_id"),
        # Exclude the worker from their own colleague count.
        (col("workers") - 1).alias("colleagues_met"),
        col("patients").alias("patients_met"),
    )
    return (
        tables["staff"]
        .select("staff_id")
        .join(exposure_counts, "staff_id", "left")
        .fillna(0)
    )


def staff_contact_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group staff into connected components, linking workers who share a slot.

    Returns ``staff_id, group_id, group_size``; ``group_id`` is the group's minimum ``staff_id``.
    """
    tables = open_tables(spark, source)
    shifts = get_staffed_shifts(tables)
    # Linking each worker to one representative per slot gives the same components as all pairs.
    representatives = shifts.groupBy(SLOT_KEY).agg(F.min("staff_id").alias("dst"))
    edges = lookup(shifts, representatives, SLOT_KEY).select(
        col("staff_id").alias("src"), "dst"
    )
    components = connected_components(edges).withColumnRenamed("node", "staff_id")
    members = stage(
        tables["staff"]
        .join(components, "staff_id", "left")
        .select("staff_id", coalesce("component", "staff_id").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("staff_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, "component").drop("component")


def _collect_shared_slots(presence: DataFrame) -> DataFrame:
    """Collect each person's shared ``slots`` as sorted IDs, assigned by descending slot size."""
    shared_slots = presence.groupBy(SLOT_KEY).count().filter(col("count") > 1)
    slot_ids = with_row_index(shared_slots.orderBy(desc("count"), *SLOT_KEY), "slot")
    slots = sort_array(collect_list("slot")).alias("slots")
    return lookup(presence, slot_ids, SLOT_KEY).groupBy(_PERSON_KEY).agg(slots)


def _find_run_boundaries(indexed_people: DataFrame) -> DataFrame:
    """Find the start (``step`` 1) and exclusive end (-1) of each slot's ``place`` ranges."""
    step = col("step")
    return (
        indexed_people.withColumn("slot", explode("slots"))
        .withColumn("step", explode(lit([1, -1])))
        .groupBy(
            "slot", "is_worker", (col("place") + (step < 0).cast("int")).alias("place")
        )
        .agg(F.sum(step).alias("step"))
        .filter(step != 0)
    )


def _count_people_per_roster(rosters: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count ``workers`` and ``patients`` per roster with a sweep line over its slots' ranges."""
    window = Window.partitionBy("roster", "is_worker").orderBy("place")
    length = when(
        F.sum("step").over(window) > 0, lead("place").over(window) - col("place")
    )
    is_worker = col("is_worker")
    return (
        lookup(
            rosters.select("roster", explode("slots").alias("slot")), boundaries, "slot"
        )
        .withColumn("covered", length)
        .groupBy("roster")
        .agg(
            sum_where("covered", is_worker).alias("workers"),
            sum_where("covered", ~is_worker).alias("patients"),
        )
    )
