"""Data quality checks that report constraint violations in the raw tables before a load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from vialflow.functions.values import all_not_null, any_of, row_to_json
from vialflow.operators import facts
from vialflow.operators.joins import anti_join
from vialflow.operators.quality import rules
from vialflow.operators.quality.profiling import fill_missing_column_counts
from vialflow.operators.stacking import count_rows, union_all
from vialflow.schema import TABLES, Table
from vialflow.sources.store import replace_table
from vialflow.sources.tables import Source, open_tables


def check_not_null(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count nulls in every declared column. Empty or unparseable strings count as non-null.

    Overwrites the ``null_violations`` table under ``output`` with the rows that contain nulls.

    Returns ``table_name, column_name, row_count, null_count``, including columns with no nulls.
    """
    tables = open_tables(spark, source)
    violations = _store_violations(
        [_find_rows_with_nulls(tables[name], table) for name, table in TABLES.items()],
        output,
        "null_violations",
    )
    null_counts = (
        violations.select("table_name", explode("column_names").alias("column_name"))
        .groupBy("table_name", "column_name")
        .agg(count("*").alias("null_count"))
    )
    row_counts = count_rows({name: tables[name] for name in TABLES}, "table_name")
    counts = fill_missing_column_counts(null_counts).join(row_counts, "table_name")
    return counts.select("table_name", "column_name", "row_count", "null_count")


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys, skipping rows with a null in the key.

    Returns ``table_name, key_text, copies, variants``. One variant indicates exact duplicates;
    more than one indicates conflicting rows.
    """
    tables = open_tables(spark, source)
    return union_all(
        _find_duplicate_keys(tables[name], table) for name, table in TABLES.items()
    )


def check_foreign_keys(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find non-null values of declared foreign keys that have no match in the parent table.

    Overwrites the ``foreign_key_violations`` table under ``output`` with the deduplicated orphan
    rows and their occurrence counts.

    Returns ``table_name, column_name, missing_value, row_count``.
    """
    tables = open_tables(spark, source)
    orphan_dfs = [
        anti_join(
            rules.deduplicate_with_counts(tables[name]),
            rules.select_parent_keys(tables, parent, column),
            column,
        )
        .filter(col(column).isNotNull())
        .select(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            col(column).alias("missing_value"),
            row_to_json(table.columns).alias("record"),
            "copies",
        )
        for name, table in TABLES.items()
        for column, parent in table.foreign_keys.items()
    ]
    return (
        _store_violations(orphan_dfs, output, "foreign_key_violations")
        .groupBy("table_name", "column_name", "missing_value")
        .agg(F.sum("copies").alias("row_count"))
    )


def check_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find products that require no doses and batches manufactured before 2020. Nulls pass.

    Returns ``table_name, row_id, column_name, bad_value``.
    """
    tables = open_tables(spark, source)
    return union_all(
        tables[name]
        .filter(rule.broken)
        .select(
            lit(name).alias("table_name"),
            _row_id(table),
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias("bad_value"),
        )
        for name, table in TABLES.items()
        for rule in rules.value_rules(table)
    )


def check_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings that exceed their column's maximum length, measured in code points.

    Returns ``table_name, column_name, row_id, actual_chars, max_chars``.
    """
    tables = open_tables(spark, source)
    return union_all(
        _find_length_violations(tables[name], table) for name, table in TABLES.items()
    )


def _store_violations(
    dfs: list[DataFrame], output: str | None, table_name: str
) -> DataFrame:
    return replace_table(
        union_all(dfs), output, table_name, partition_by=["table_name"]
    )


def _row_id(table: Table) -> Column:
    """Return the first column as a string, to help locate the row in its source sheet."""
    return col(next(iter(table.columns))).cast("string").alias("row_id")


def _find_rows_with_nulls(df: DataFrame, table: Table) -> DataFrame:
    null_columns = [
        when(rule.broken, rule.column) for rule in rules.not_null_rules(table)
    ]
    return df.filter(~all_not_null(table.columns)).select(
        lit(table.name).alias("table_name"),
        array_compact(array(*null_columns)).alias("column_names"),
        row_to_json(table.columns).alias("record"),
    )


def _find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    # A struct is never null, so wrapping the columns makes null count as a distinct value.
    variant_count = count_distinct(struct(*table.non_key)) if table.non_key else lit(1)
    return (
        facts.with_parsed_dates(df, table)
        .filter(all_not_null(table.key))
        .groupBy(*table.key)
        .agg(count("*").alias("copies"), variant_count.cast("long").alias("variants"))
        .filter(col("copies") > 1)
        .select(
            lit(table.name).alias("table_name"),
            concat_ws("|", *table.key).alias("key_text"),
            "copies",
            "variants",
        )
    )


def _find_length_violations(df: DataFrame, table: Table) -> DataFrame:
    lengths = [
        struct(
            lit(name).alias("column_name"),
            length(name).alias("actual_chars"),
            lit(limit).alias("max_chars"),
        )
        for name, limit in table.max_chars.items()
    ]
    return (
        df.filter(any_of(rule.broken for rule in rules.length_rules(table)))
        .select(
            lit(table.name).alias("table_name"), _row_id(table), inline(array(*lengths))
        )
        .filter(col("actual_chars") > col("max_chars"))
        .select("table_name", "column_name", "row_id", "actual_chars", "max_chars")
    )
