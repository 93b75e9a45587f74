"""Lenient load: write the valid rows and quarantine the rest with a rejection reason."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from vialflow.functions.values import row_to_json
from vialflow.operators import facts
from vialflow.operators.joins import lookup, split_duplicate_candidates
from vialflow.operators.quality import rules
from vialflow.operators.quality.cleaning import normalise_diagnosis_dates
from vialflow.operators.stacking import union_all
from vialflow.plans.target import Target, derive_load_id
from vialflow.runtime import narrow_row_settings, run_concurrently, stage
from vialflow.schema import TABLES, Table
from vialflow.sources.tables import Source, Tables, open_tables

LOADED = "loaded"


def load_with_quarantine(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_id: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Append the valid rows of the twelve raw tables to ``target`` and quarantine the others.

    Each row gets the first matching outcome: ``dropped`` (an incomplete or unparseable diagnosis),
    ``missing``, ``too_long``, ``check``, ``orphan``, ``duplicate`` or otherwise ``loaded``. Foreign
    keys are checked against loaded rows, so rejections cascade. For duplicate keys, an existing row
    takes precedence; otherwise the row whose non-key values sort first is kept. ``date_formats``
    are fallback Spark patterns for diagnosis dates in non-standard formats.

    Rerunning a load resumes it if it was interrupted and is otherwise a no-op. Loads are identified
    by ``load_id``, which is derived from the source files by default.

    Returns ``table_name, outcome, row_count`` for this load.
    """
    tables, destination = open_tables(spark, source), Target.at(spark, target)
    load_id = load_id or derive_load_id(spark, tables)
    if not destination.log.is_finished(load_id):
        tables = normalise_diagnosis_dates(tables, date_formats)
        jobs = {
            name: partial(_load_table, tables[name], table, destination, load_id)
            for name, table in TABLES.items()
        }
        parents = {name: table.foreign_keys.values() for name, table in TABLES.items()}
        destination.create_tables()
        with destination.log.loading(load_id), narrow_row_settings(spark):
            run_concurrently(spark, jobs, needs=parents)
    return _summarise_outcomes(destination, load_id)


def _load_table(
    raw: DataFrame, table: Table, target: Target, load_id: str, *parents: DataFrame
) -> DataFrame:
    """Load one table, checking foreign keys against ``parents``, and return its stored rows."""
    target_table = target.table(table)
    quarantine = target.quarantine(table)
    # The quarantine part is written last, so a resumed load can skip tables that already have one.
    if not quarantine.has(load_id):
        validated = _validate_rows(
            raw, table, dict(zip(table.foreign_keys.values(), parents))
        )
        resolved = _resolve_duplicates(
            validated, target_table.read_without(load_id), table
        )
        target_table.append(resolved.filter("loads"), load_id)
        quarantine.append(_get_rejected_rows(resolved, table), load_id)
    return target_table.read()


def _validate_rows(raw: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Return typed rows with ``copies``, plus a ``reason`` and raw ``record`` for invalid rows."""
    projected = raw.select(*table.columns)
    raw_cols = list(table.columns)
    if table.typed_dates:
        projected = projected.withColumn("_raw", struct(*table.columns))
        raw_cols = [f"_raw.{name}" for name in table.columns]
    parsed = facts.with_parsed_dates(projected, table)
    df, row_rules = rules.prepare_row_rules(parsed, table, parents)
    reason = coalesce(*(when(rule.broken, rule.reason) for rule in row_rules))
    record = row_to_json(raw_cols)
    return (
        df.withColumn("reason", reason)
        .withColumn("record", when(col("reason").isNotNull(), record))
        .select(*table.columns, "reason", "record", "copies")
    )


def _resolve_duplicates(
    validated: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Deduplicate rows and add a ``loads`` flag marking the row to write for each new key.

    Most keys are unique, so only duplicate candidates are shuffled to find duplicates and conflicts.
    """
    key_cols = list(table.key)

    def with_load_flag(df: DataFrame) -> DataFrame:
        is_loadable = col("reason").isNull() & col("taken").isNull()
        df = lookup(
            df, stored.select(*key_cols, lit(True).alias("taken")), key_cols, "left"
        )
        return df.select(*validated.columns, is_loadable.alias("loads"))

    unique, candidates = split_duplicate_candidates(stage(validated), key_cols)
    candidates = candidates.groupBy(*table.columns, "reason", "record").agg(
        F.sum("copies").alias("copies")
    )
    return with_load_flag(unique).unionByName(
        _resolve_key_conflicts(stage(with_load_flag(candidates)), table)
    )


def _resolve_key_conflicts(df: DataFrame, table: Table) -> DataFrame:
    """For each key, keep ``loads`` set only on the loadable row whose non-key values sort first."""
    if not table.non_key:
        return df
    key_cols = list(table.key)
    values = struct(*table.non_key)
    conflicts = (
        df.filter("loads")
        .groupBy(key_cols)
        .agg(F.min(values).alias("least"), count("*").alias("claims"))
        .filter(col("claims") > 1)
    )
    is_min = coalesce(values == col("least"), lit(True))
    resolved = lookup(df, conflicts, key_cols, "left").withColumn(
        "loads", col("loads") & is_min
    )
    return resolved.select(df.columns)


def _get_rejected_rows(resolved: DataFrame, table: Table) -> DataFrame:
    """Return rejected rows, including extra copies of loaded rows, so each raw row counts once."""
    return resolved.select(
        lit(table.name).alias("table_name"),
        coalesce("reason", lit(rules.DUPLICATE)).alias("reason"),
        coalesce("record", row_to_json(table.columns)).alias("record"),
        (col("copies") - col("loads").cast("int")).alias("copies"),
    ).filter(col("copies") > 0)


def _summarise_outcomes(target: Target, load_id: str) -> DataFrame:
    loaded = union_all(
        target.table(table).read([load_id]).select(lit(name).alias("table_name"))
        for name, table in TABLES.items()
    ).withColumns({"reason": lit(LOADED), "copies": lit(1)})
    rejected = union_all(
        target.quarantine(table).read([load_id]) for table in TABLES.values()
    )
    return (
        loaded.unionByName(rejected.drop("record"))
        .groupBy("table_name", col("reason").alias("outcome"))
        .agg(F.sum("copies").alias("row_count"))
    )
