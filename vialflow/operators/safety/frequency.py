"""Symptom frequency among the recipients of each product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    hll_sketch_estimate,
    inline,
    struct,
    xxhash64,
)

from vialflow import defaults
from vialflow.functions.labels import NOT_OBSERVED_LABEL, frequency_label
from vialflow.functions.sketches import distinct_sketch
from vialflow.operators import facts
from vialflow.operators.joins import lookup
from vialflow.sources.tables import Source, Tables, open_tables


def symptom_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each product's recipients who later reported each catalogued symptom.

    A case is a patient diagnosed on or after any dose of the product, with no time limit, so a
    mixed course counts towards each of its products. Combinations with no cases are omitted.

    Returns ``type_id, symptom, frequency``, sorted by product and symptom.
    """
    tables = open_tables(spark, source)
    products = tables["vaccine_types"].select("type_id")
    first_doses = (
        lookup(facts.get_doses_with_product(tables), products, "type_id", "left_semi")
        .groupBy(col("patient_id").alias("person"), "type_id")
        .agg(F.min("held_on").alias("first_on"))
    )
    last_reports = (
        facts.filter_known_symptoms(facts.get_diagnosis_records(tables), tables)
        .groupBy(col("patient_id").alias("person"), "symptom")
        .agg(F.max("diagnosed_on").alias("last_on"))
    )
    # Counting the dates rather than the rows lets Spark reuse the shuffle of first_doses.
    counts = _count_cases_and_recipients(
        first_doses, last_reports, people=count("first_on")
    )
    return counts.select("type_id", "symptom", "frequency").orderBy(
        "type_id", "symptom"
    )


def approx_symptom_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate ``symptom_frequency`` and its underlying counts to within a few per cent.

    Patient, session and symptom keys are hashed, and patients are counted with HLL sketches. Doses
    are not deduplicated first and each log is shuffled by patient only once, so shuffle volume is
    much lower than for the exact report. A full scan is still required.

    Returns ``type_id, symptom, cases, recipients, frequency``.
    """
    tables = open_tables(spark, source)
    patient_hash = xxhash64("patient_id").alias("person")
    session_hash = xxhash64(*facts.SESSION_KEY).alias("session")
    doses = lookup(
        facts.get_dose_records(tables).select(session_hash, patient_hash, "held_on"),
        _session_products(tables).select(session_hash, "type_id"),
        "session",
    )
    reports = facts.filter_known_symptoms(facts.get_diagnosis_records(tables), tables)
    reports = reports.select(
        patient_hash, xxhash64("symptom").alias("symptom"), "diagnosed_on"
    )
    counts = _count_cases_and_recipients(
        _aggregate_per_person(doses, "type_id", F.min("held_on").alias("first_on")),
        _aggregate_per_person(
            reports, "symptom", F.max("diagnosed_on").alias("last_on")
        ),
        people=hll_sketch_estimate(distinct_sketch("person")),
    )
    symptom_names = tables["symptoms"].select(
        xxhash64("symptom").alias("hashed"), "symptom"
    )
    counts_with_names = counts.withColumnRenamed("symptom", "hashed").join(
        symptom_names, "hashed"
    )
    return counts_with_names.select(counts.columns)


def symptom_frequency_labels(
    spark: SparkSession, source: Source, type_ids: Sequence[str] = defaults.MAIN_TYPES
) -> DataFrame:
    """Label every catalogued symptom as very common, common, rare or ``-`` for each product.

    Returns ``symptom, criticality`` and one column per product, named by its lower-case ID.
    """
    tables = open_tables(spark, source)
    return label_frequencies(tables, symptom_frequency(spark, tables), type_ids)


def label_frequencies(
    tables: Tables,
    frequencies: DataFrame,
    type_ids: Sequence[str] = defaults.MAIN_TYPES,
) -> DataFrame:
    """Derive ``symptom_frequency_labels`` from the output of ``symptom_frequency``."""
    labels = (
        frequencies.groupBy("symptom")
        .pivot("type_id", list(type_ids))
        .agg(F.max(frequency_label(col("frequency"))))
        .toDF("symptom", *(type_id.lower() for type_id in type_ids))
    )
    catalogue = tables["symptoms"].select("symptom", "criticality")
    return catalogue.join(labels, "symptom", "left").fillna(NOT_OBSERVED_LABEL)


def _session_products(tables: Tables) -> DataFrame:
    products = tables["vaccine_types"].select("type_id")
    return lookup(facts.get_session_batches(tables), products, "type_id", "left_semi")


def _aggregate_per_person(
    events: DataFrame, group_col: str, date_agg: Column
) -> DataFrame:
    """Aggregate by person and ``group_col``, keeping the rows partitioned by person for the join.

    Each person's events are collected into a set, bounded by distinct dates times catalogue size.
    """
    event_struct = struct(*events.drop("person").columns)
    grouped = events.groupBy("person").agg(collect_set(event_struct).alias("events"))
    return (
        grouped.select("person", inline("events"))
        .groupBy("person", group_col)
        .agg(date_agg)
    )


def _count_cases_and_recipients(
    first_doses: DataFrame, last_reports: DataFrame, people: Column
) -> DataFrame:
    """Count ``cases`` per product and symptom, and ``recipients`` per product.

    Only a person's first dose of a product and last report of a symptom matter. Both inputs are
    pre-aggregated to those rows, so the catalogue sizes bound the join fan-out per person.
    """
    return (
        first_doses.join(last_reports, "person")
        .filter(col("last_on") >= col("first_on"))
        .groupBy("type_id", "symptom")
        .agg(people.alias("cases"))
        .join(first_doses.groupBy("type_id").agg(people.alias("recipients")), "type_id")
        .withColumn("frequency", col("cases") / col("recipients"))
    )
