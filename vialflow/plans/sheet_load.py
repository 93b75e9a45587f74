"""Load spreadsheet data from folders of workbooks and from CSV exports of a sheet."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from vialflow.functions.values import map_value, normalise_name
from vialflow.operators import facts
from vialflow.operators.quality.cleaning import (
    conform_to_schema,
    find_schema_mismatches,
    resolve_sheet_layouts,
)
from vialflow.operators.quality.profiling import column_profile
from vialflow.plans.target import Target, derive_load_id_from_files
from vialflow.runtime import run_concurrently, stage
from vialflow.schema import TABLES, TABLES_BY_SHEET, Table
from vialflow.sources.sheets import read_text_sheets
from vialflow.sources.store import AppendTable, replace_table, table_path
from vialflow.sources.workbooks import read_workbooks

_HEADERS = "headers"
_MISMATCH_COLUMNS = dict.fromkeys(
    ["sheet_id", "problem", "column_name", "raw_value"], "string"
)


def load_workbooks(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_id: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Append every sheet of the workbooks in ``folder`` to its table under ``target``.

    Sheets and columns are matched by name, ignoring case, padding and order, and a table may span
    multiple workbooks. Incomplete and unparseable diagnoses are dropped. No other validation rules
    apply; to enforce them, use ``target`` as the source of another load. Schema mismatches (unknown
    sheets or columns, failed casts and values without a header) are recorded in the ``misfits``
    table. ``date_formats`` are fallback Spark patterns for dates in non-standard formats.

    Rerunning a load resumes it if it was interrupted and is otherwise a no-op.

    Returns the ``column_profile`` of the stored tables.
    """
    destination = Target.at(spark, target)
    load_id = load_id or derive_load_id_from_files(spark, [folder])
    if not destination.log.is_finished(load_id):
        # Parse the workbooks first so that a corrupt file leaves the target unchanged.
        sheet_rows = _stage_workbooks(spark, folder)
        destination.create_tables()
        with destination.log.loading(load_id):
            _append_sheets(sheet_rows, destination, load_id, date_formats)
    return column_profile(spark, destination.location)


def conform_text_sheet(
    spark: SparkSession,
    path: str,
    table_name: str = "batches",
    output: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Read one table from CSV files with inconsistent headers and conform it to its schema.

    The rows overwrite the ``conformed_<table_name>`` table under ``output``. Unknown columns and
    values that fail to cast or have no header overwrite the ``misfits_<table_name>`` table.
    ``date_formats`` are fallback Spark patterns for dates in non-standard formats.

    Returns the table's columns and ``failed_casts``, the number of such values in each row.
    """
    table = TABLES[table_name]
    sheets = read_text_sheets(spark, path)
    layouts = resolve_sheet_layouts(
        sheets.headers.withColumn("table_name", lit(table_name))
    )
    replace_table(
        find_schema_mismatches(sheets.rows, layouts, date_formats),
        output,
        f"misfits_{table_name}",
    )
    df = conform_to_schema(sheets.rows, layouts, table, date_formats)
    return replace_table(df, output, f"conformed_{table_name}")


def _stage_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each workbook once and stage the rows, partitioned by ``section`` (headers or table)."""
    return stage(
        read_workbooks(spark, folder)
        .withColumn("table_name", map_value(normalise_name("sheet"), TABLES_BY_SHEET))
        .select(
            concat_ws("#", "workbook", "sheet").alias("sheet_id"),
            "table_name",
            "cells",
            when(col("is_header"), _HEADERS)
            .otherwise(col("table_name"))
            .alias("section"),
        ),
        partition_by=["section"],
    )


def _append_sheets(
    sheet_rows: DataFrame, target: Target, load_id: str, date_formats: Sequence[str]
) -> None:
    section = col("section")
    layouts = stage(
        resolve_sheet_layouts(sheet_rows.filter(section == _HEADERS)).hint("rebalance")
    )

    def append_table(table: Table) -> None:
        df = conform_to_schema(
            sheet_rows.filter(section == table.name), layouts, table, date_formats
        )
        if table.typed_dates:
            df = facts.filter_complete_rows(df, table)
        target.table(table).append(df, load_id)

    def append_mismatches() -> None:
        mismatches = find_schema_mismatches(
            sheet_rows.filter(section != _HEADERS), layouts, date_formats
        )
        path = table_path(target.location, "misfits")
        AppendTable(target.spark, path, _MISMATCH_COLUMNS).append(
            mismatches.hint("rebalance"), load_id
        )

    jobs = {name: partial(append_table, table) for name, table in TABLES.items()}
    run_concurrently(target.spark, {**jobs, "misfits": append_mismatches})
