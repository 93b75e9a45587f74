"""Open the twelve tables from a folder, a database or caller-supplied DataFrames."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from vialflow.schema import TABLES, Table
from vialflow.sources.database import Database
from vialflow.sources.load_log import LoadLog
from vialflow.sources.store import open_stored_table, table_path

Tables = Mapping[str, DataFrame]
Source = str | Tables


class TableFolder(Mapping[str, DataFrame]):
    """A lazy mapping of a folder's tables, each read with its declared schema on first access.

    The folder contains either raw ``<name>.parquet`` files or folders, or the output of a load.
    """

    def __init__(self, spark: SparkSession, location: str):
        log = LoadLog(spark, location)
        self._loaded = log.exists()
        if self._loaded:
            log.require_finished()
        self._spark = spark
        self.location = location
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def _read(self, name: str) -> DataFrame:
        table = TABLES[name]
        if self._loaded:
            return open_stored_table(self._spark, self.location, table).read()
        return self._spark.read.schema(table.raw_schema).parquet(
            table_path(self.location, name)
        )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open tables from a folder path or a mapping of table names to DataFrames."""
    return source if isinstance(source, Mapping) else TableFolder(spark, str(source))


def read_database_tables(
    spark: SparkSession, database: Database, sheet_names: bool = False
) -> Tables:
    """Read the twelve tables from a relational database as a source for any query or load.

    Tables are looked up by name, or by workbook sheet name if ``sheet_names`` is set. Columns may
    use their declared names or header aliases. Reads are partitioned across several connections
    when the table has a date column.
    """

    def read_table(table: Table) -> DataFrame:
        query = f"SELECT * FROM {table.sheet if sheet_names else table.name}"
        dtypes = database.fetch(spark, query).dtypes
        partition_column = next(
            (header for header, dtype in dtypes if dtype == "date"), None
        )
        column_names = [
            table.columns_by_header.get(header.lower(), header) for header, _ in dtypes
        ]
        return database.fetch(spark, query, partition_column).toDF(*column_names)

    return {name: read_table(table) for name, table in TABLES.items()}
