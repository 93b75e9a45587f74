"""Fuzzy matching to detect patients who may be registered under more than one ID."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    split,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from vialflow.functions.values import normalise_person_name
from vialflow.operators.joins import lookup
from vialflow.runtime import stage
from vialflow.sources.tables import Source, open_tables

# Target salt bucket size when pairing patients who share a name and birth date.
_PEOPLE_PER_SLICE = 500


def duplicate_patients(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of patients with the same birth date and names within an edit distance of 1.

    Duplicate registrations split a person's doses across IDs, which distorts coverage. Names are
    compared in lower case with whitespace collapsed. Birth date alone is never a join key, so a
    widely shared placeholder date costs no more than any other.

    Returns ``patient_id, other_id, born_on, edits``, with the smaller ID first.
    """
    patients = stage(
        open_tables(spark, source)["patients"]
        .filter(col("born_on").isNotNull() & (trim("name") != ""))
        .select("patient_id", "born_on", normalise_person_name("name").alias("name"))
        .withColumn("spelling", xxhash64("born_on", "name"))
    )
    matches = stage(_match_similar_names(patients))
    other_patients = patients.toDF(*(f"other_{name}" for name in patients.columns))

    all_salts = explode(sequence(lit(0), col("slices") - 1))
    salt = pmod(xxhash64("other_patient_id"), "slices")
    left = lookup(patients, matches, "spelling").withColumn("slice", all_salts)
    right = lookup(
        other_patients, matches.drop("edit_at"), "other_spelling"
    ).withColumn("slice", salt)
    is_ordered_pair = (col("spelling") < col("other_spelling")) | (
        col("patient_id") < col("other_patient_id")
    )
    # A broadcast would defeat the salting, which spreads large duplicate groups across tasks.
    # Names are matched by hash, so compare the actual values to rule out collisions.
    return (
        left.join(right.hint("merge"), ["spelling", "other_spelling", "slice"])
        .filter(is_ordered_pair & (col("born_on") == col("other_born_on")))
        .select(
            least("patient_id", "other_patient_id").alias("patient_id"),
            greatest("patient_id", "other_patient_id").alias("other_id"),
            "born_on",
            _edit_distance_at(col("name"), col("other_name"), col("edit_at")).alias(
                "edits"
            ),
        )
        .filter(col("edits").isNotNull())
    )


def _edit_distance_at(name: Column, other_name: Column, position: Column) -> Column:
    """Return 0 if the names are equal, 1 if they differ only at ``position``, and null otherwise.

    Spark's built-in ``levenshtein`` is quadratic in the string length, even with a threshold.
    """
    lengths = length(name), length(other_name)
    suffix_length = greatest(*lengths) - position
    same_prefix = F.left(name, position - 1) == F.left(other_name, position - 1)
    same_suffix = F.right(name, suffix_length) == F.right(other_name, suffix_length)
    is_single_edit = same_prefix & same_suffix & (F.abs(lengths[0] - lengths[1]) <= 1)
    return when(name == other_name, 0).when(is_single_edit, 1)


def _match_similar_names(patients: DataFrame) -> DataFrame:
    """Return matching ``spelling`` and ``other_spelling`` pairs, with ``edit_at`` and ``slices``.

    Each name is expanded to itself and all its single-character deletions. Two names are one edit
    apart if and only if deleting the same position makes them equal, or one is a deletion variant
    of the other. Every pair produced by the join is therefore a match.
    """
    position = col("cut")
    is_full_name = col("cut") == 0
    # Partition size is bounded by the variant's number of positions times the alphabet size.
    variant_window = Window.partitionBy("rest")
    is_shared = F.min("spelling").over(variant_window) < F.max("spelling").over(
        variant_window
    )
    shared_variants = stage(
        _build_deletion_hashes(
            patients.groupBy("spelling", "born_on", "name").agg(
                count("*").alias("holders")
            )
        )
        .withColumn("shared", is_shared | (is_full_name & (col("holders") > 1)))
        .filter("shared")
    )
    other_variants = shared_variants.select(
        "rest",
        position.alias("edit_at"),
        explode(array(position, lit(0))).alias("cut"),
        col("spelling").alias("partner"),
        col("holders").alias("partner_holders"),
    )
    smaller_group_size = F.max(least("holders", "partner_holders"))
    return (
        shared_variants.join(other_variants, ["rest", "cut"])
        .groupBy(
            least("spelling", "partner").alias("spelling"),
            greatest("spelling", "partner").alias("other_spelling"),
        )
        .agg(
            F.max("edit_at").alias("edit_at"),
            ceil(smaller_group_size / _PEOPLE_PER_SLICE).alias("slices"),
        )
    )


def _build_deletion_hashes(spellings: DataFrame) -> DataFrame:
    """Hash each birth date and name into ``rest``, deleting position ``cut`` (0 for no deletion).

    A string's hash is the XOR of its (character, position) hashes. A deletion leaves the prefix in
    place and shifts the suffix left, so two cumulative XORs hash all variants in linear time.
    """
    position = col("cut")
    char_hash, shifted_hash = (
        when(position > 0, xxhash64("character", position - shift)) for shift in (0, 1)
    )
    name_window = Window.partitionBy("spelling").orderBy(position)

    def cumulative_xor(frame_end: int, hashes: Column) -> Column:
        frame = name_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return zeroifnull(bit_xor(hashes).over(frame))

    end = Window.unboundedFollowing
    suffix_hash = cumulative_xor(end, shifted_hash).bitwiseXOR(
        cumulative_xor(0, shifted_hash)
    )
    variant_hash = when(position == 0, cumulative_xor(end, char_hash)).otherwise(
        cumulative_xor(-1, char_hash).bitwiseXOR(suffix_hash)
    )
    characters = posexplode(array_prepend(split("name", ""), "")).alias(
        "cut", "character"
    )
    return (
        spellings.repartition("spelling")
        .select("spelling", "born_on", "holders", characters)
        .select(
            xxhash64("born_on", variant_hash).alias("rest"),
            "cut",
            "spelling",
            "holders",
        )
    )
