"""Analysis of reported symptoms, regardless of vaccination status."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    lag,
    row_number,
    size,
    sort_array,
)

from vialflow import defaults
from vialflow.operators import facts
from vialflow.operators.sequences import with_row_index
from vialflow.runtime import stage
from vialflow.sources.store import replace_table
from vialflow.sources.tables import Source, Tables, open_tables


def patient_symptoms(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save each registered patient's diagnoses with their gender and birth date.

    Overwrites the ``patient_symptoms`` table under ``output``. Uncatalogued symptoms are included.

    Returns the saved ``row_index, patient_id, gender, born_on, symptom, diagnosed_on``.
    """
    indexed_diagnoses = with_row_index(
        diagnoses_with_patient(open_tables(spark, source))
    )
    return replace_table(indexed_diagnoses, output, "patient_symptoms")


def top_symptoms_by_gender(
    spark: SparkSession,
    source: Source,
    k: int = defaults.TOP_SYMPTOMS,
    genders: Sequence[str] = defaults.GENDERS,
) -> DataFrame:
    """Return the ``k`` most reported symptoms per gender, breaking ties by ascending symptom name.

    Returns ``gender, symptom, reports``, sorted by gender and then by descending report count.
    """
    return most_reported(diagnoses_with_patient(open_tables(spark, source)), k, genders)


def symptom_episodes(
    spark: SparkSession, source: Source, max_gap_days: int = 14
) -> DataFrame:
    """Group reports into episodes per patient and symptom, so follow-ups are not new illnesses.

    A report more than ``max_gap_days`` after the preceding one starts a new episode.

    Returns ``patient_id, symptom, started_on, ended_on, reports``.
    """
    # Each window partition has one row per date, which bounds its size regardless of report volume.
    history_window = Window.partitionBy("patient_id", "symptom").orderBy("diagnosed_on")
    gap_days = datediff("diagnosed_on", lag("diagnosed_on").over(history_window))
    return (
        facts.get_diagnoses(open_tables(spark, source))
        .withColumn("starts_anew", gap_days > max_gap_days)
        .withColumn("episode", count_if("starts_anew").over(history_window))
        .groupBy("patient_id", "symptom", "episode")
        .agg(
            F.min("diagnosed_on").alias("started_on"),
            F.max("diagnosed_on").alias("ended_on"),
            count("*").alias("reports"),
        )
        .drop("episode")
    )


def frequent_symptom_sets(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find sets of two or more symptoms present in at least ``min_share`` of symptom profiles.

    Returns ``symptom_set, set_size, patient_count``, with each set in ascending order.
    """
    profiles = stage(
        build_symptom_profiles(open_tables(spark, source)).select("symptoms")
    )
    profile_count = max(profiles.count(), 1)
    min_patients = max(math.ceil(Fraction(str(min_share)) * profile_count), 1)
    # Subtract 0.5 so that floating-point error cannot raise the minimum support count by one.
    fp_growth = FPGrowth(
        itemsCol="symptoms", minSupport=(min_patients - 0.5) / profile_count
    )
    return (
        fp_growth.fit(profiles)
        .freqItemsets.select(
            sort_array("items").alias("symptom_set"),
            size("items").alias("set_size"),
            col("freq").alias("patient_count"),
        )
        .filter(col("set_size") >= 2)
    )


def build_symptom_profiles(tables: Tables) -> DataFrame:
    """Collect a sorted set of catalogued ``symptoms`` per patient, bounded by catalogue size."""
    return (
        facts.filter_known_symptoms(facts.get_diagnosis_records(tables), tables)
        .groupBy("patient_id")
        .agg(sort_array(collect_set("symptom")).alias("symptoms"))
    )


def diagnoses_with_patient(tables: Tables) -> DataFrame:
    """Return the ``patient_symptoms`` rows without saving them or adding a row index."""
    joined = facts.lookup_patient(
        facts.get_diagnoses(tables), tables["patients"], tables
    )
    return joined.select("patient_id", "gender", "born_on", "symptom", "diagnosed_on")


def most_reported(
    diagnoses: DataFrame,
    k: int = defaults.TOP_SYMPTOMS,
    genders: Sequence[str] = defaults.GENDERS,
) -> DataFrame:
    """Derive ``top_symptoms_by_gender`` from the output of ``patient_symptoms``."""
    sort_order = [desc("reports"), "symptom"]
    return (
        diagnoses.filter(col("gender").isin(*genders))
        .groupBy("gender", "symptom")
        .agg(count("*").alias("reports"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("gender").orderBy(*sort_order)),
        )
        .filter(col("place") <= k)
        .drop("place")
        .orderBy("gender", *sort_order)
    )
