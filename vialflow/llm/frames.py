"""Helpers for building document keys and joining results while preserving other columns."""

import uuid
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from vialflow.runtime import stage, supplied_settings

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Return the ``document`` struct used to identify and order documents."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("variant")).alias(
        "document"
    )


def document_id(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return nullif(key["id"], lit(_MAX_ID))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    temp_name = _temp_column_name()
    struct_df = rows.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns({name: col(temp_name)[name] for name in fields}).drop(
        temp_name
    )


def join_results(
    rows: DataFrame,
    key: Column,
    results: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``results`` and add the fields of the struct returned by ``build_fields``.

    The first column of ``results`` must be unique and is joined on ``key``. ``build_fields``
    receives the matching row as a struct, or null if there is no match.
    """
    join_key = _temp_column_name()
    result = _temp_column_name()
    packed = results.select(
        col(results.columns[0]).alias(join_key), struct("*").alias(result)
    )
    joined = rows.withColumn(join_key, key).join(packed, join_key, "left")
    return with_struct_fields(joined, build_fields(col(result))).drop(join_key, result)


def select_distinct_documents(documents: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row per document whose key is in the ``document`` column of ``selected``."""
    left_key = _temp_column_name()
    right_key = _temp_column_name()
    keys = selected.select(col("document").alias(right_key)).distinct()
    joined = documents.withColumn(left_key, document_key()).join(
        keys, col(left_key) == col(right_key)
    )
    # The join casts the left key, so only the right key matches the output partitioning.
    return joined.dropDuplicates([right_key]).drop(left_key, right_key)


def materialise(rows: DataFrame) -> DataFrame:
    """Stage the rows in the shared directory and clean up the shuffle files that produced them."""
    with supplied_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(rows)


def salt_for(row_key: Column | str, num_salts: Column | str) -> Column:
    """Return a deterministic salt in ``[0, num_salts)`` that spreads a group's rows evenly."""
    return pmod(xxhash64(row_key), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Replicate each row once per salt in ``[0, num_salts)``."""
    return explode(sequence(lit(0).cast("long"), num_salts - 1))


def to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction to avoid rounding errors in boundary comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError("a threshold lies above 0 and at most at 1")
    return Fraction(threshold).limit_denominator(10_000)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
