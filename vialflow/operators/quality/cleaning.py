"""Clean manually entered text and conform it to the declared schema."""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from vialflow.functions.dates import parse_free_text_date
from vialflow.functions.values import any_of, map_value, normalise_name
from vialflow.operators import facts
from vialflow.operators.joins import lookup
from vialflow.schema import TABLES, Table
from vialflow.sources.tables import Source, Tables, open_tables

_COLUMN_BY_HEADER = {
    f"{table.name}.{header}": column
    for table in TABLES.values()
    for header, column in table.columns_by_header.items()
}
_CAST_TYPES = {
    f"{table.name}.{column}": dtype
    for table in TABLES.values()
    for column, dtype in table.columns.items()
    if dtype != "string"
}


def clean_diagnoses(
    spark: SparkSession, source: Source, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse free-text diagnosis dates and drop unparseable or incomplete records.

    All other rows are retained, including duplicates and unknown patients or symptoms.
    ``date_formats`` are Spark patterns, such as ``MMM d yyyy``, tried after the standard formats.

    Returns ``patient_id, symptom, diagnosed_on``.
    """
    return facts.get_diagnosis_records(
        normalise_diagnosis_dates(open_tables(spark, source), date_formats)
    )


def normalise_diagnosis_dates(tables: Tables, date_formats: Sequence[str]) -> Tables:
    """Return the tables, standardising diagnosis dates that only ``date_formats`` can parse."""
    if not date_formats or dict(tables["diagnoses"].dtypes)["diagnosed_on"] != "string":
        return tables
    raw_date = col("diagnosed_on")
    fallback_date = when(
        parse_free_text_date(raw_date).isNull(),
        parse_free_text_date(raw_date, date_formats),
    )
    normalised_date = coalesce(fallback_date.cast("string"), raw_date)
    diagnoses = tables["diagnoses"].withColumn("diagnosed_on", normalised_date)
    return ChainMap({"diagnoses": diagnoses}, tables)


def resolve_sheet_layouts(headers: DataFrame) -> DataFrame:
    """Map the header ``cells`` to declared column names, once per sheet.

    Returns ``sheet_id, table_name, headers, columns``; unknown headers map to null.
    """

    def resolve_column(header: Column) -> Column:
        return map_value(
            concat_ws(".", "table_name", normalise_name(header)), _COLUMN_BY_HEADER
        )

    columns = transform("cells", resolve_column).alias("columns")
    return headers.select(
        "sheet_id", "table_name", col("cells").alias("headers"), columns
    )


def conform_to_schema(
    df: DataFrame, layouts: DataFrame, table: Table, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Map raw rows to the table's columns and types, using each sheet's own layout.

    Empty strings, missing columns and values that fail to cast become null.

    Returns the table's columns and ``failed_casts``, the number of cast failures in the row.
    """
    positions = layouts.selectExpr(
        "sheet_id",
        *(
            f"int(array_position(columns, '{name}')) - 1 AS {name}"
            for name in table.columns
        ),
    )
    raw_values = lookup(df, positions, "sheet_id").selectExpr(
        *(f"nullif(get(cells, {name}), '') AS {name}" for name in table.columns)
    )
    cast_exprs = {
        name: _cast_column(name, dtype, date_formats)
        for name, dtype in table.columns.items()
        if dtype != "string"
    }
    failure_flags = [
        isnotnull(name) & expr.isNull() for name, expr in cast_exprs.items()
    ]
    failed_casts = sum((flag.cast("int") for flag in failure_flags), lit(0))
    return raw_values.withColumns({**cast_exprs, "failed_casts": failed_casts})


def find_schema_mismatches(
    df: DataFrame, layouts: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Find the headers and values that ``conform_to_schema`` discards, for any number of tables.

    Returns ``sheet_id, problem, column_name, raw_value``. The problem is ``unknown_sheet``,
    ``unknown_column`` or ``repeated_column`` for a header, and ``failed_cast`` or ``no_header``
    for a value.
    """
    headers = layouts.select(
        "*", posexplode("columns").alias("position", "column_name")
    )
    header_problem = (
        when(isnull("table_name"), "unknown_sheet")
        .when(isnull("column_name"), "unknown_column")
        .when(
            F.expr("array_position(columns, column_name) <= position"),
            "repeated_column",
        )
    )
    headers = headers.withColumn("problem", header_problem)
    invalid_headers = headers.filter(isnotnull("problem")).withColumn(
        "raw_value", get("headers", "position")
    )

    columns_to_cast = (
        headers.filter(isnull("problem"))
        .withColumn(
            "kind", map_value(concat_ws(".", "table_name", "column_name"), _CAST_TYPES)
        )
        .filter(isnotnull("kind"))
    )
    cast_failed = any_of(
        (col("kind") == dtype) & _cast_column("raw_value", dtype, date_formats).isNull()
        for dtype in sorted(set(_CAST_TYPES.values()))
    )
    invalid_values = (
        lookup(df, columns_to_cast, "sheet_id")
        .withColumns(
            {"problem": lit("failed_cast"), "raw_value": get("cells", "position")}
        )
        .filter(cast_failed)
    )

    def is_headerless(cell: Column, position: Column) -> Column:
        return (cell != "") & (coalesce(get("headers", position), lit("")) == "")

    # Only scan the cells of rows long enough to reach the first column without a header.
    blank_flags = transform("headers", lambda header: coalesce(header, lit("")) == "")
    known_layouts = layouts.filter(isnotnull("table_name")).withColumn(
        "first_blank", array_position(array_append(blank_flags, True), True)
    )
    wide_rows = lookup(df, known_layouts, "sheet_id").filter(
        size("cells") >= col("first_blank")
    )
    headerless_values = wide_rows.select(
        "sheet_id",
        lit("no_header"),
        lit(None),
        explode(F.filter("cells", is_headerless)),
    )
    columns = ["sheet_id", "problem", "column_name", "raw_value"]
    mismatches = (
        invalid_headers.select(columns)
        .union(invalid_values.select(columns))
        .union(headerless_values)
    )
    return mismatches.filter("raw_value != ''")


def _cast_column(name: str, dtype: str, date_formats: Sequence[str]) -> Column:
    return (
        parse_free_text_date(name, date_formats)
        if dtype == "date"
        else col(name).try_cast(dtype)
    )
