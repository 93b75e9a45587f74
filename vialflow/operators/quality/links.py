"""Referential integrity checks for foreign keys that the schema does not declare."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from vialflow.functions.values import all_not_null, normalise_person_name, sum_where
from vialflow.operators.joins import lookup
from vialflow.operators.quality import rules
from vialflow.operators.stacking import union_all
from vialflow.sources.tables import Source, open_tables

# Maps each link name to (child table, foreign key columns, parent table).
UNDECLARED_FOREIGN_KEYS = {
    "batches.station": ("batches", ["station"], "stations"),
    "shifts.station": ("shifts", ["station"], "stations"),
    "sessions.station": ("sessions", ["station"], "stations"),
    "doses.station": ("doses", ["station"], "stations"),
    "transports.to_station": ("transports", ["to_station"], "stations"),
    "transports.from_station": ("transports", ["from_station"], "stations"),
    "transports.batch_id": ("transports", ["batch_id"], "batches"),
    "doses.patient_id": ("doses", ["patient_id"], "patients"),
    "diagnoses.patient_id": ("diagnoses", ["patient_id"], "patients"),
    "diagnoses.symptom": ("diagnoses", ["symptom"], "symptoms"),
    "doses.session": ("doses", ["held_on", "station"], "sessions"),
}


def check_undeclared_links(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orphan rows that joins silently drop, for each undeclared foreign key.

    Returns ``link, rows_checked, orphan_rows, orphan_values``.
    """
    tables = open_tables(spark, source)

    def count_orphans(
        link: str, child: str, columns: list[str], parent: str
    ) -> DataFrame:
        key_counts = (
            tables[child].filter(all_not_null(columns)).groupBy(columns).count()
        )
        parent_keys = rules.select_parent_keys(tables, parent, *columns).distinct()
        is_orphan = col("found").isNull()
        return key_counts.join(
            parent_keys.withColumn("found", lit(True)), columns, "left"
        ).agg(
            lit(link).alias("link"),
            zeroifnull(F.sum("count")).alias("rows_checked"),
            sum_where("count", is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )

    return union_all(
        count_orphans(link, *spec) for link, spec in UNDECLARED_FOREIGN_KEYS.items()
    )


def station_spelling_fixes(spark: SparkSession, source: Source) -> DataFrame:
    """List the unknown station names in use and suggest a registered station for each.

    A station is suggested if it is the only match after normalising case and whitespace.

    Returns ``written_as, row_count, station``; ``station`` is null if there is no suggestion.
    """
    tables = open_tables(spark, source)
    referenced_names = union_all(
        tables[child].select(*columns).toDF("written_as")
        for child, columns, parent in UNDECLARED_FOREIGN_KEYS.values()
        if parent == "stations"
    )
    unmatched_names = (
        referenced_names.dropna()
        .groupBy("written_as")
        .agg(count("*").alias("row_count"))
        .join(
            rules.select_parent_keys(tables, "stations", "written_as"),
            "written_as",
            "left_anti",
        )
        .withColumn("plain", normalise_person_name("written_as"))
    )
    suggestions = (
        tables["stations"]
        .groupBy(normalise_person_name("station").alias("plain"))
        .agg(when(count("*") == 1, F.min("station")).alias("station"))
    )
    return lookup(unmatched_names, suggestions, "plain", "left").drop("plain")
