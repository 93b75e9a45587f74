"""Strict load: write all rows if they are valid, and nothing if any row fails validation."""

import logging
from dataclasses import dataclass
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count_if, isnull, lit, when, zeroifnull

from vialflow.functions.values import all_not_null, sum_where
from vialflow.operators import facts
from vialflow.operators.quality import rules
from vialflow.operators.quality.cleaning import normalise_diagnosis_dates
from vialflow.plans.target import Target, derive_load_id
from vialflow.runtime import create_literal_df, run_concurrently
from vialflow.schema import TABLES, Table
from vialflow.sources.tables import Source, Tables, open_tables

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, rows_dropped bigint, rows_invalid bigint,"
    " rows_written bigint"
)


class LoadValidationError(ValueError):
    """Raised when a load is rejected because some rows violate the validation rules."""


@dataclass(frozen=True)
class ValidationResult:
    """Row counts and rule violations for one table's new rows."""

    rows_read: int
    rows_dropped: int
    rows_invalid: int
    broken_rules: list[str]


def load_all_or_nothing(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_id: str | None = None,
    raise_on_refusal: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Append the twelve raw tables to ``target`` only if every row passes validation.

    Incomplete and unparseable diagnoses are dropped first. Keys are checked across both existing
    and new rows, and all new rows with a duplicate key are invalid. A rejected load logs the
    violated rules, or raises ``LoadValidationError`` if ``raise_on_refusal`` is set.
    ``date_formats`` are fallback Spark patterns for diagnosis dates in non-standard formats.

    Rerunning a load that was interrupted while writing completes it. Loads are identified by
    ``load_id``, which is derived from the source files by default.

    Returns ``table_name, rows_read, rows_dropped, rows_invalid, rows_written``.
    """
    tables, destination = open_tables(spark, source), Target.at(spark, target)
    load_id = destination.log.first_unfinished_id(
        load_id or derive_load_id(spark, tables)
    )
    destination.create_tables()
    destination.log.require_finished(resuming=load_id)

    tables = normalise_diagnosis_dates(tables, date_formats)
    stored = {
        name: destination.table(table).read_without(load_id)
        for name, table in TABLES.items()
    }
    results = run_concurrently(
        spark,
        {
            name: partial(validate, table, tables, stored)
            for name, table in TABLES.items()
        },
    )
    violations = [rule for result in results.values() for rule in result.broken_rules]
    if not violations:
        with destination.log.loading(load_id):
            _append_all(tables, destination, load_id)
    elif raise_on_refusal:
        raise LoadValidationError(f"broken rules: {', '.join(violations)}")
    else:
        logger.warning("Load refused. Broken rules: %s", ", ".join(violations))

    report = []
    for name, result in results.items():
        rows_written = 0 if violations else result.rows_read - result.rows_dropped
        report.append(
            (
                name,
                result.rows_read,
                result.rows_dropped,
                result.rows_invalid,
                rows_written,
            )
        )
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def validate(table: Table, new: Tables, stored: Tables) -> ValidationResult:
    """Validate a table's new rows against all its rules, with a single shuffle on its key."""
    parents = {
        name: new[name].unionByName(stored[name], allowMissingColumns=True)
        for name in table.foreign_keys.values()
    }
    parsed = facts.with_parsed_dates(new[table.name], table)
    df, row_rules = rules.prepare_row_rules(parsed, table, parents)
    row_rules = [rule for rule in row_rules if rule.reason != rules.DROPPED]
    # Encode violations as a bitmask, one bit per rule, to reduce the shuffle size.
    violation_mask = sum(
        when(rule.broken, 1 << bit).otherwise(0) for bit, rule in enumerate(row_rules)
    )
    key_stats = (
        df.select(*table.key, "copies", violation_mask.alias("faults"))
        .unionByName(stored[table.name].select(*table.key), allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(
            count_if(isnull("copies")).alias("stored_rows"),
            zeroifnull(F.sum("copies")).alias("new_rows"),
            bit_or("faults").alias("faults"),
        )
    )
    key_not_null = all_not_null(table.key)
    is_retained = key_not_null if table.typed_dates else lit(True)
    is_duplicate = key_not_null & (col("stored_rows") + col("new_rows") > 1)
    rows_read, rows_dropped, rows_invalid, rows_duplicated, combined_mask = (
        key_stats.agg(
            zeroifnull(F.sum("new_rows")),
            sum_where("new_rows", ~is_retained),
            sum_where("new_rows", is_retained & (is_duplicate | (col("faults") != 0))),
            sum_where("new_rows", is_duplicate),
            zeroifnull(bit_or(when(is_retained, col("faults")))),
        ).first()
    )

    violations = [
        f"{table.name}.{rule.column} {rule.reason}"
        for bit, rule in enumerate(row_rules)
        if combined_mask >> bit & 1
    ]
    if rows_duplicated:
        violations.append(f"{table.name} key {rules.DUPLICATE}")
    return ValidationResult(rows_read, rows_dropped, rows_invalid, violations)


def _append_all(tables: Tables, target: Target, load_id: str) -> None:
    def append_table(table: Table) -> None:
        target.table(table).append(
            facts.filter_complete_rows(tables[table.name], table), load_id
        )

    run_concurrently(
        target.spark,
        {name: partial(append_table, table) for name, table in TABLES.items()},
    )
