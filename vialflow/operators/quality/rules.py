"""Declared table constraints as row-level predicates, since Spark does not enforce them."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length, lit

from vialflow.operators.joins import lookup
from vialflow.schema import TABLES, Table

DROPPED = "dropped"
MISSING = "missing"
TOO_LONG = "too_long"
CHECK = "check"
ORPHAN = "orphan"
DUPLICATE = "duplicate"


class Rule(NamedTuple):
    """A validation rule for one column. Rows where ``broken`` is true fail with ``reason``."""

    reason: str
    column: str
    broken: Column


def not_null_rules(table: Table) -> list[Rule]:
    """Build a not-null rule per column. Manually entered tables drop incomplete rows instead."""
    reason = DROPPED if table.typed_dates else MISSING
    return [Rule(reason, name, col(name).isNull()) for name in table.columns]


def length_rules(table: Table) -> list[Rule]:
    """Build rules that require strings to be within their column's maximum length."""
    return [
        Rule(TOO_LONG, name, length(name) > limit)
        for name, limit in table.max_chars.items()
    ]


def value_rules(table: Table) -> list[Rule]:
    """Build rules that require values to exceed their column's lower bound."""
    return [
        Rule(CHECK, name, col(name) <= bound)
        for name, bound in table.must_exceed.items()
    ]


def prepare_row_rules(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, list[Rule]]:
    """Look up foreign keys so that every rule except the primary key is a row-level predicate.

    Returns the DataFrame with lookup flags and a ``copies`` count added, and the rules in order
    of precedence.
    """
    df = (
        deduplicate_with_counts(df)
        if table.foreign_keys
        else df.withColumn("copies", lit(1))
    )
    rules = [*not_null_rules(table), *length_rules(table), *value_rules(table)]
    for column, parent in table.foreign_keys.items():
        found_col = f"_found_{column}"
        parent_keys = (
            select_parent_keys(parents, parent, column)
            .distinct()
            .withColumn(found_col, lit(True))
        )
        df = lookup(df, parent_keys, column, "left")
        rules.append(
            Rule(ORPHAN, column, col(column).isNotNull() & col(found_col).isNull())
        )
    return df, rules


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add a ``copies`` count, so that duplicates cannot skew a join."""
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def select_parent_keys(
    parents: Mapping[str, DataFrame], parent: str, *child_columns: str
) -> DataFrame:
    """Select a parent table's primary key, renamed to match the child's foreign key columns."""
    return parents[parent].select(*TABLES[parent].key).toDF(*child_columns)
