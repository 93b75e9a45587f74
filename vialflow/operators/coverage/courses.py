"""Per-patient dose histories, pairs and intervals.

Windows and arrays in this module hold one entry per patient and date, or per patient, date and
product. Their size is therefore bounded by the date range, even for a hot key such as a
placeholder ID shared by many unidentified patients.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_set,
    count,
    datediff,
    explode,
    explode_outer,
    get,
    lag,
    lead,
    lit,
    median,
    posexplode,
    rank,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from vialflow.functions.dates import month_start
from vialflow.functions.values import all_not_null, any_of, count_not_null
from vialflow.operators import facts
from vialflow.operators.joins import lookup
from vialflow.operators.sequences import with_row_index
from vialflow.sources.store import replace_table
from vialflow.sources.tables import Source, Tables, open_tables

# Split dose histories into slices of this size to spread pair generation across tasks.
_DOSES_PER_SLICE = 16


def dose_pairs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write all (earlier, later) dose pairs for each registered patient, with their products.

    Three dose dates produce three rows; ``dose_pairs_corrected`` produces one row per patient.
    ``date2`` and ``type2`` are null for patients with one dose date, and all four dose columns are
    null for patients with no doses. Overwrites the ``dose_pairs`` table under ``output``.

    Returns the saved ``row_index, patient_id, date1, type1, date2, type2``.
    """
    pairs = with_row_index(build_dose_pairs(open_tables(spark, source)))
    return replace_table(pairs, output, "dose_pairs")


def dose_pairs_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Build exactly one row per registered patient, with their first two dose dates and products.

    Returns ``patient_id, date1, type1, date2, type2, dose_count``.
    """
    tables = open_tables(spark, source)
    return (
        tables["patients"]
        .select("patient_id")
        .join(get_first_two_doses(tables), "patient_id", "left")
        .withColumn("dose_count", count_not_null(["date1", "date2"]))
    )


def dose_facts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the dose fact table, with each dose's batch, product, manufacturer and dose number.

    A patient's doses on the same day share a dose number. Overwrites the ``dose_facts`` table
    under ``output``, partitioned by ``held_month`` to allow partition pruning by month.

    Returns the stored ``patient_id, held_on, station, batch_id, type_id, maker_id, dose_number,
    days_since_previous``.
    """
    tables = open_tables(spark, source)
    df = (
        _rank_doses_by_date(tables)
        .select(
            "patient_id",
            *facts.SESSION_KEY,
            "batch_id",
            "type_id",
            "maker_id",
            "dose_number",
            "days_since_previous",
        )
        .withColumn("held_month", month_start("held_on"))
    )
    return replace_table(df, output, "dose_facts", partition_by=["held_month"]).drop(
        "held_month"
    )


def dosing_errors(
    spark: SparkSession, source: Source, min_gap_days: int = 14
) -> DataFrame:
    """Flag registered patients' doses that need clinical review.

    ``same_day``: the patient has another dose on the same date. ``too_soon``: fewer than
    ``min_gap_days`` have passed since the previous dose date. ``beyond_course``: the dose number
    exceeds the product's required dose count.

    Returns ``patient_id, held_on, station, type_id, dose_number`` and the three flags.
    """
    tables = open_tables(spark, source)
    flags = {
        "same_day": col("several_that_day"),
        "too_soon": col("days_since_previous") < min_gap_days,
        "beyond_course": col("dose_number") > col("required_doses"),
    }
    flagged_doses = (
        lookup(_rank_doses_by_date(tables), tables["vaccine_types"], "type_id", "left")
        .filter(any_of(flags.values()))
        .withColumns({name: flag.eqNullSafe(True) for name, flag in flags.items()})
        .select("patient_id", *facts.SESSION_KEY, "type_id", "dose_number", *flags)
    )
    return facts.filter_registered_patients(flagged_doses, tables)


def dose_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the days between registered patients' first two doses per product combination.

    Returns ``type1, type2, patient_count, min_days, median_days, mean_days, max_days``.
    """
    tables = open_tables(spark, source)
    interval_days = datediff("date2", "date1")
    # The exact median keeps one counter per distinct interval, not one entry per patient.
    return (
        get_first_two_doses(tables)
        .filter(all_not_null(["type1", "type2"]))
        .join(tables["patients"].select("patient_id"), "patient_id")
        .groupBy("type1", "type2")
        .agg(
            count("*").alias("patient_count"),
            F.min(interval_days).alias("min_days"),
            median(interval_days).alias("median_days"),
            avg(interval_days).alias("mean_days"),
            F.max(interval_days).alias("max_days"),
        )
    )


def build_dose_pairs(tables: Tables) -> DataFrame:
    """Build the ``dose_pairs`` rows without adding a row index or writing the table."""
    last_index = zeroifnull(array_size("doses") - 1)
    first_on, last_on = (get("doses", index)["held_on"] for index in (0, last_index))
    multi_date = (first_on < last_on).alias("several_dates")
    slice_offsets = sequence(lit(0), last_index, lit(_DOSES_PER_SLICE))
    slice_doses = F.slice("doses", col("slice_start") + 1, _DOSES_PER_SLICE)
    later_doses = F.filter(
        "doses", lambda dose: dose["held_on"] > col("earlier.held_on")
    )
    slices = (
        tables["patients"]
        .join(build_dose_histories(tables).hint("merge"), "patient_id", "left")
        .select(
            "patient_id",
            "doses",
            multi_date,
            explode(slice_offsets).alias("slice_start"),
        )
    )
    # Almost all histories fit in one slice, so only the extra slices are worth shuffling.
    extra_slices = slices.filter(col("slice_start") > 0).repartition(
        "patient_id", "slice_start"
    )
    return (
        slices.filter(col("slice_start") == 0)
        .unionByName(extra_slices)
        .withColumn("earlier", explode_outer(slice_doses))
        .withColumn("later", explode_outer(later_doses))
        .filter(col("later").isNotNull() | ~col("several_dates").eqNullSafe(True))
        .select(
            "patient_id",
            col("earlier.held_on").alias("date1"),
            col("earlier.type_id").alias("type1"),
            col("later.held_on").alias("date2"),
            col("later.type_id").alias("type2"),
        )
    )


def get_first_two_doses(tables: Tables) -> DataFrame:
    """Return ``date1, type1, date2, type2`` per ``patient_id`` with a dose, registered or not."""
    patient_window = Window.partitionBy("patient_id").orderBy("held_on")
    return (
        facts.with_batch(facts.get_daily_doses(tables), tables, "left")
        .select(
            "patient_id",
            col("held_on").alias("date1"),
            col("type_id").alias("type1"),
            lead("held_on").over(patient_window).alias("date2"),
            lead("type_id").over(patient_window).alias("type2"),
            row_number().over(patient_window).alias("dose_number"),
        )
        .filter(col("dose_number") == 1)
        .drop("dose_number")
    )


def build_dose_histories(tables: Tables) -> DataFrame:
    """Collect each patient's distinct ``(held_on, type_id)`` values into a sorted ``doses`` array.

    ``type_id`` is null when the product is unknown.
    """
    doses = sort_array(collect_set(struct("held_on", "type_id"))).alias("doses")
    return facts.get_doses_with_product(tables).groupBy("patient_id").agg(doses)


def count_dose_pairs(tables: Tables, known_products_only: bool = False) -> DataFrame:
    """Count dose pairs without materialising the ``dose_pairs`` rows.

    Returns one row per dose in ``build_dose_histories``, with its ``patient_id``, zero-based
    ``position``, ``held_on`` and the number of ``pairs`` in which it is the later dose.
    """
    is_eligible = col("type_id").isNotNull() if known_products_only else lit(True)
    rank_window = Window.partitionBy("patient_id", is_eligible).orderBy("held_on")
    pair_count = (
        when(is_eligible, rank().over(rank_window) - 1).otherwise(0).alias("pairs")
    )
    return (
        build_dose_histories(tables)
        .select("patient_id", posexplode("doses").alias("position", "dose"))
        .select("patient_id", "position", "dose.*")
        .select("patient_id", "position", "held_on", pair_count)
    )


def _rank_doses_by_date(tables: Tables) -> DataFrame:
    """Return each dose with its batch columns and its dense rank by date for the patient."""
    day_key = ["patient_id", "held_on"]
    window = Window.partitionBy("patient_id").orderBy("held_on")
    ranked_dates = (
        facts.get_dose_records(tables)
        .groupBy(day_key)
        .agg((F.min("station") < F.max("station")).alias("several_that_day"))
        .withColumn("dose_number", row_number().over(window))
        .withColumn(
            "days_since_previous", datediff("held_on", lag("held_on").over(window))
        )
    )
    return lookup(
        facts.with_batch(facts.doses(tables), tables, "left"), ranked_dates, day_key
    )
