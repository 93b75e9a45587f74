"""Vaccine uptake over time and by station."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    when,
)

from vialflow.functions.dates import date_label
from vialflow.functions.sketches import distinct_sketch
from vialflow.functions.values import all_not_null
from vialflow.operators import facts
from vialflow.operators.coverage.courses import get_first_two_doses, count_dose_pairs
from vialflow.operators.sequences import running_total
from vialflow.sources.store import replace_table
from vialflow.sources.tables import Source, Tables, open_tables


def first_dose_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative count of patients, registered or not, by first dose date.

    Returns ``held_on, date_label, total`` for each date on which the total increases.
    """
    records = facts.get_dose_records(open_tables(spark, source))
    first_doses = records.groupBy("patient_id").agg(F.min("held_on").alias("held_on"))
    return _build_cumulative_curve(first_doses, rise=count("*"))


def second_dose_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative count of ``dose_pairs`` with two known products, by later dose date.

    A patient with three doses is counted three times; ``second_dose_curve_corrected`` counts each
    patient once.

    Returns ``held_on, date_label, total``.
    """
    events = _build_uptake_events(open_tables(spark, source))
    return _build_cumulative_curve(events.filter(col("pairs") > 0), rise=F.sum("pairs"))


def second_dose_curve_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative count of registered patients by second dose date.

    Only patients whose first two doses have known products are counted.

    Returns ``held_on, date_label, total``.
    """
    tables = open_tables(spark, source)
    return curve_of_pairs(
        get_first_two_doses(tables).join(tables["patients"], "patient_id")
    )


def uptake_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ``first_dose_curve`` and ``second_dose_curve`` on a shared date axis for charting.

    Returns ``held_on, first_total, second_total``.
    """
    return (
        _build_uptake_events(open_tables(spark, source))
        .filter(col("starts") + col("pairs") > 0)
        .groupBy("held_on")
        .agg(F.sum("starts").alias("starts"), F.sum("pairs").alias("pairs"))
        .select(
            "held_on",
            running_total("starts", "held_on").alias("first_total"),
            running_total("pairs", "held_on").alias("second_total"),
        )
    )


def uptake_timeline_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative first-dose and second-dose totals, counting each patient once per curve.

    Second doses only count for registered patients whose first two doses have known products.

    Returns ``held_on, first_total, second_total``.
    """
    tables = open_tables(spark, source)
    registered_patients = tables["patients"].select(
        "patient_id", lit(True).alias("registered")
    )
    completed_on = when(all_not_null(["registered", "type1", "type2"]), col("date2"))
    return (
        get_first_two_doses(tables)
        .join(registered_patients, "patient_id", "left")
        .select(
            posexplode(array("date1", completed_on)).alias("earlier_doses", "held_on")
        )
        .filter(col("held_on").isNotNull())
        .groupBy("held_on")
        .agg(
            count_if(col("earlier_doses") == 0).alias("starts"),
            count_if(col("earlier_doses") == 1).alias("completions"),
        )
        .select(
            "held_on",
            running_total("starts", "held_on").alias("first_total"),
            running_total("completions", "held_on").alias("second_total"),
        )
    )


def approx_patients_reached(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per station and month, and estimate distinct patient counts.

    Overwrites the ``reach_summaries`` table under ``output``.

    Returns the result of ``estimate_reach`` over all stored summaries.
    """
    summaries = (
        facts.doses(open_tables(spark, source))
        .groupBy("station", date_format("held_on", "yyyy-MM").alias("month"))
        .agg(
            count("*").alias("dose_count"),
            distinct_sketch("patient_id").alias("people"),
        )
    )
    return estimate_reach(replace_table(summaries, output, "reach_summaries"))


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct patient counts from any subset of ``reach_summaries``.

    Returns ``scope, label, dose_count, people`` per station, per month and overall.
    """
    scope = (
        when(col("station").isNotNull(), "station")
        .when(col("month").isNotNull(), "month")
        .otherwise("all")
    )
    return (
        summaries.groupingSets([["station"], ["month"], []], "station", "month")
        .agg(
            F.sum("dose_count").alias("dose_count"),
            hll_sketch_estimate(hll_union_agg("people")).alias("people"),
        )
        .select(
            scope.alias("scope"),
            coalesce("station", "month", lit("all")).alias("label"),
            "dose_count",
            "people",
        )
    )


def curve_of_pairs(pairs: DataFrame) -> DataFrame:
    """Compute the cumulative count of dose pairs with two known products, by later dose date."""
    complete = pairs.filter(all_not_null(["type1", "type2"]))
    return _build_cumulative_curve(
        complete.withColumnRenamed("date2", "held_on"), rise=count("*")
    )


def align_curves(first: DataFrame, second: DataFrame) -> DataFrame:
    """Derive ``uptake_timeline`` from the two curves, each with one row per date."""
    first = first.select("held_on", col("total").alias("first"), lit(0).alias("second"))
    second = second.select(
        "held_on", lit(0).alias("first"), col("total").alias("second")
    )
    # Totals never decrease, so a running max forward-fills each curve over the other's dates.
    window = Window.orderBy("held_on")
    totals = [
        F.max(curve).over(window).alias(f"{curve}_total")
        for curve in ("first", "second")
    ]
    return first.unionByName(second).select("held_on", *totals).distinct()


def _build_uptake_events(tables: Tables) -> DataFrame:
    """Return each dose's ``held_on`` and its curve increments, ``starts`` and ``pairs``."""
    registered_patients = tables["patients"].select(
        "patient_id", lit(True).alias("registered")
    )
    return (
        count_dose_pairs(tables, known_products_only=True)
        .join(registered_patients, "patient_id", "left")
        .select(
            "held_on",
            (col("position") == 0).cast("int").alias("starts"),
            when(col("registered"), col("pairs")).otherwise(0).alias("pairs"),
        )
    )


def _build_cumulative_curve(events: DataFrame, rise: Column) -> DataFrame:
    daily_increments = events.groupBy("held_on").agg(rise.alias("rise"))
    return daily_increments.select(
        "held_on",
        date_label("held_on").alias("date_label"),
        running_total("rise", "held_on").alias("total"),
    )
