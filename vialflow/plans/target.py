"""The location that loads write to: the twelve stored tables, a quarantine and a load log."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from vialflow.runtime import run_concurrently, new_scratch_path
from vialflow.schema import TABLES, Table
from vialflow.sources import files
from vialflow.sources.load_log import LoadLog
from vialflow.sources.store import AppendTable, open_stored_table, table_path
from vialflow.sources.tables import TableFolder, Tables

# Each distinct rejected row is stored once, as JSON, with its occurrence count.
_QUARANTINE_COLUMNS = {
    "table_name": "string",
    "reason": "string",
    "record": "string",
    "copies": "bigint",
}


@dataclass(frozen=True)
class Target:
    """The target tables at one location. Concurrent loads are not supported."""

    spark: SparkSession
    location: str

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> "Target":
        """Return the target at ``location``, defaulting to a new scratch folder for trial runs."""
        return cls(spark, str(location or new_scratch_path(spark, "tables")))

    @property
    def log(self) -> LoadLog:
        """The log of started and finished loads for this target."""
        return LoadLog(self.spark, self.location)

    def table(self, table: Table) -> AppendTable:
        """Return the stored table for the given table definition."""
        return open_stored_table(self.spark, self.location, table)

    def quarantine(self, table: Table) -> AppendTable:
        """Return the quarantine table holding a table's rejected rows and rejection reasons."""
        path = table_path(f"{self.location}/quarantine", table.name)
        return AppendTable(self.spark, path, _QUARANTINE_COLUMNS)

    def create_tables(self, *selected_tables: Table) -> None:
        """Create the given typed tables (all twelve by default) if they do not already exist."""
        if not self.log.exists():
            existing_names = files.list_names(self.spark, self.location)
            if any(f"{name}.parquet" in existing_names for name in TABLES):
                raise ValueError(
                    f"{self.location} holds raw tables and cannot be loaded into"
                )
            self.log.create()
        tables = selected_tables or TABLES.values()
        run_concurrently(
            self.spark, {table.name: self.table(table).declare for table in tables}
        )


def derive_load_id_from_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Derive a deterministic load ID from the input files, so that a rerun gets the same ID.

    Only paths, sizes and modification times are hashed. Changing any of them yields a new ID.
    """
    listing = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    digest = listing.agg(F.hex(bit_xor(xxhash64("path", "length", "modificationTime"))))
    return f"load-{digest.first()[0] or 'empty'}".lower()


def derive_load_id(spark: SparkSession, tables: Tables) -> str:
    """Derive a source's load ID. DataFrames have no stable identity, so they get a random ID."""
    if isinstance(tables, TableFolder):
        return derive_load_id_from_files(
            spark, [table_path(tables.location, name) for name in TABLES]
        )
    return f"load-{uuid.uuid4().hex}"
