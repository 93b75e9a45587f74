"""Vaccination coverage of registered patients by age band."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    when,
)

from vialflow import defaults
from vialflow.functions.dates import age_in_years, month_start, week_start
from vialflow.functions.labels import AGE_BANDS, age_band, age_band_column
from vialflow.functions.values import count_not_null, sum_where
from vialflow.operators import facts
from vialflow.operators.coverage.courses import count_dose_pairs
from vialflow.operators.joins import lookup
from vialflow.sources.tables import Source, Tables, open_tables

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Replicate patient rows in blocks to avoid building one large array for a patient with many pairs.
_COPIES_PER_BLOCK = 1024


def patient_age_groups(
    spark: SparkSession, source: Source, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Assign each patient an age band on ``as_of``, or null if the birth date is unknown.

    Returns ``patient_id, name, born_on, gender, age_group``.
    """
    return _patients_with_age_band(open_tables(spark, source), as_of)


def patient_dose_status(
    spark: SparkSession, source: Source, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List each patient's age band and dose count (0, 1 or 2), once per ``dose_pairs`` row.

    Returns ``patient_id, name, born_on, gender, age_group, dose_count``.
    """
    block_offsets = sequence(lit(0), col("entries") - 1, lit(_COPIES_PER_BLOCK))
    block_size = least(col("entries") - col("before"), lit(_COPIES_PER_BLOCK))
    return (
        _dose_counts_per_patient(open_tables(spark, source), as_of)
        .withColumn("before", explode(block_offsets))
        .withColumn("entry", explode(sequence(lit(1), block_size)))
        .drop("entries", "before", "entry")
    )


def patient_dose_status_corrected(
    spark: SparkSession, source: Source, as_of: date = defaults.AS_OF
) -> DataFrame:
    """List each patient once, with their age band and count of distinct dose dates, capped at 2.

    Returns ``patient_id, name, born_on, gender, age_group, dose_count``.
    """
    tables = open_tables(spark, source)
    first_on = F.min("held_on")
    last_on = F.max("held_on")
    dose_dates = (
        facts.get_dose_records(tables)
        .groupBy("patient_id")
        .agg(
            first_on.alias("first_on"),
            when(last_on > first_on, last_on).alias("later_on"),
        )
    )
    return (
        _patients_with_age_band(tables, as_of)
        .join(dose_dates, "patient_id", "left")
        .withColumn("dose_count", count_not_null(["first_on", "later_on"]))
        .drop("first_on", "later_on")
    )


def coverage_by_age(
    spark: SparkSession, source: Source, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compute the percentage of ``patient_dose_status`` rows with 0, 1 and 2 doses per age band.

    A patient with three doses is counted three times; ``coverage_by_age_corrected`` counts each
    patient once.

    Returns ``dose_count`` and one column per band, null where the band has no matching rows.
    """
    dose_counts = _dose_counts_per_patient(open_tables(spark, source), as_of)
    return pivot_age_bands(band_percentages(dose_counts, weight="entries"))


def coverage_totals(
    spark: SparkSession, source: Source, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compute each band's denominator and percentage total to validate ``coverage_by_age``.

    Returns ``age_group, entries, total_percent``.
    """
    dose_counts = _dose_counts_per_patient(open_tables(spark, source), as_of)
    return sum_percentages_by_band(band_percentages(dose_counts, weight="entries"))


def coverage_by_age_corrected(
    spark: SparkSession, source: Source, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compute the percentage of patients with 0, 1 and 2 or more dose dates per age band.

    Returns ``dose_count`` and one column per band, null where the band has no matching patients.
    """
    statuses = patient_dose_status_corrected(spark, source, as_of)
    return pivot_age_bands(band_percentages(statuses))


def coverage_by_month(
    spark: SparkSession, source: Source, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Compute month-end one-dose and two-dose coverage per age band for the year of ``as_of``.

    Age bands are fixed on ``as_of``, so coverage never decreases from month to month.

    Returns ``age_group, month_start, population, one_dose, two_doses, one_dose_percent,
    two_doses_percent``.
    """
    tables = open_tables(spark, source)
    patient_window = Window.partitionBy("patient_id").orderBy("held_on")
    dose_months = (
        facts.get_dose_records(tables)
        .select("patient_id", "held_on")
        .distinct()
        .select(
            "patient_id",
            month_start("held_on").alias("first_month"),
            month_start(lead("held_on").over(patient_window)).alias("second_month"),
            row_number().over(patient_window).alias("dose_number"),
        )
        .filter(col("dose_number") == 1)
    )
    cohorts = (
        _patients_with_age_band(tables, as_of)
        .filter(col("born_on").isNotNull())
        .join(dose_months, "patient_id", "left")
        .groupBy("age_group", "first_month", "second_month")
        .agg(count("*").alias("people"))
    )
    months = [date(as_of.year, month, 1) for month in range(1, 13)]
    return (
        cohorts.withColumn("month_start", explode(lit(months)))
        .groupBy("age_group", "month_start")
        .agg(
            F.sum("people").alias("population"),
            sum_where("people", col("first_month") <= col("month_start")).alias(
                "one_dose"
            ),
            sum_where("people", col("second_month") <= col("month_start")).alias(
                "two_doses"
            ),
        )
        .withColumn("one_dose_percent", 100 * col("one_dose") / col("population"))
        .withColumn("two_doses_percent", 100 * col("two_doses") / col("population"))
    )


def approx_age_at_dose(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate weekly quantiles of age at vaccination to track the roll-out from old to young.

    Returns ``week_start, dose_count, p10_days, p50_days, p90_days``, with ages in days.
    """
    tables = open_tables(spark, source)
    birth_dates = tables["patients"].select("patient_id", "born_on")
    age_days = datediff("held_on", "born_on")
    quantiles = percentile_approx(age_days, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        lookup(facts.doses(tables), birth_dates, "patient_id")
        .filter(age_days >= 0)
        .groupBy(week_start("held_on").alias("week_start"))
        .agg(
            count("*").alias("dose_count"),
            quantiles[0].alias("p10_days"),
            quantiles[1].alias("p50_days"),
            quantiles[2].alias("p90_days"),
        )
    )


def status_of_pairs(pairs: DataFrame, banded: DataFrame) -> DataFrame:
    """Derive ``patient_dose_status`` from the rows of ``dose_pairs`` and ``patient_age_groups``."""
    dose_count = count_not_null(["date1", "date2"]).alias("dose_count")
    return banded.join(
        pairs.select("patient_id", dose_count).hint("merge"), "patient_id"
    )


def band_percentages(statuses: DataFrame, weight: str | None = None) -> DataFrame:
    """Count ``entries`` per ``age_group`` and ``dose_count``, with their ``percent`` of the band.

    ``weight`` names an optional column of row weights. By default, each row counts once.
    """
    band_total = F.sum("entries").over(Window.partitionBy("age_group"))
    return (
        statuses.filter(col("born_on").isNotNull())
        .groupBy("age_group", "dose_count")
        .agg((F.sum(weight) if weight else count("*")).alias("entries"))
        .withColumn("percent", 100 * col("entries") / band_total)
    )


def pivot_age_bands(percentages: DataFrame) -> DataFrame:
    """Pivot ``band_percentages`` to one row per dose count and one column per age band."""
    pivoted = (
        percentages.groupBy("dose_count")
        .pivot("age_group", list(AGE_BANDS))
        .sum("percent")
    )
    return pivoted.toDF("dose_count", *map(age_band_column, AGE_BANDS))


def sum_percentages_by_band(percentages: DataFrame) -> DataFrame:
    """Sum the counts and percentages from ``band_percentages`` per age band."""
    return percentages.groupBy("age_group").agg(
        F.sum("entries").alias("entries"), F.sum("percent").alias("total_percent")
    )


def _patients_with_age_band(tables: Tables, as_of: date) -> DataFrame:
    band = age_band(age_in_years("born_on", as_of)).alias("age_group")
    return tables["patients"].select("patient_id", "name", "born_on", "gender", band)


def _dose_counts_per_patient(tables: Tables, as_of: date) -> DataFrame:
    """Return patients with age band, ``dose_count`` and ``dose_pairs`` row count (``entries``)."""
    pair_counts = (
        count_dose_pairs(tables)
        .groupBy("patient_id")
        .agg(F.sum("pairs").alias("pairs"), count("*").alias("products"))
    )
    paired = col("pairs") > 0
    dosed = col("products") > 0
    return (
        _patients_with_age_band(tables, as_of)
        .join(pair_counts, "patient_id", "left")
        .withColumn("dose_count", when(paired, 2).when(dosed, 1).otherwise(0))
        .withColumn(
            "entries",
            when(paired, col("pairs")).when(dosed, col("products")).otherwise(1),
        )
        .drop("pairs", "products")
    )
