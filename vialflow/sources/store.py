"""Parquet tables with idempotent overwrite, append and upsert operations."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by

from vialflow.runtime import new_scratch_path
from vialflow.schema import Table, to_ddl
from vialflow.sources import files

_PART_PREFIX = "part="
_SNAPSHOT_SUFFIX = "-full"
_VERSION = "row_version"


def table_path(location: str, name: str) -> str:
    """Return the path of the named table under ``location``."""
    return f"{str(location).rstrip('/')}/{name}.parquet"


def validate_part_name(name: str) -> None:
    """Raise if a load or delivery name is not safe to use as a partition folder name."""
    if not name.replace("-", "").replace("_", "").isalnum():
        raise ValueError(
            f"a part name holds only letters, digits, '-' and '_': {name!r}"
        )


def replace_table(
    df: DataFrame, location: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with ``df`` and return the stored table.

    If no location is given, the table is written to a new scratch folder.
    """
    path = table_path(location or new_scratch_path(df.sparkSession, "results"), name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class AppendTable:
    """A table that appends one named partition per load or delivery.

    A partition is visible only after Spark commits it. Writing the same partition again
    overwrites it, so a restarted job never creates duplicates. A table supports only one writer
    at a time.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    sort_by: Sequence[str] = ()

    def declare(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.parts():
            self.append(self._no_rows(), "declared")

    def append(self, df: DataFrame, part: str) -> None:
        """Write ``df`` as one partition, matching columns by name."""
        typed = df.selectExpr(
            *(f"CAST({name} AS {dtype})" for name, dtype in self.columns.items())
        )
        if self.sort_by:
            typed = typed.sortWithinPartitions(*self.sort_by)
        writer = typed.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self._folder(part))

    def has(self, part: str) -> bool:
        """Return whether a partition is committed."""
        return files.exists(self.spark, f"{self._folder(part)}/_SUCCESS")

    def parts(self) -> list[str]:
        """Return the sorted names of the committed partitions."""
        folders = files.list_names(self.spark, self.path)
        names = (
            name.removeprefix(_PART_PREFIX) for name in folders if _PART_PREFIX in name
        )
        return [name for name in names if self.has(name)]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all committed partitions by default."""
        folders = [
            self._folder(part) for part in (self.parts() if parts is None else parts)
        ]
        if not folders:
            return self._no_rows()
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*folders)

    def read_without(self, part: str) -> DataFrame:
        """Read all other committed partitions, so ``part`` can be validated against them."""
        return self.read(other for other in self.parts() if other != part)

    def _no_rows(self) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return self.spark.range(0).selectExpr(*nulls).limit(0)

    def _folder(self, part: str) -> str:
        validate_part_name(part)
        return f"{self.path}/{_PART_PREFIX}{part}"


def open_stored_table(spark: SparkSession, location: str, table: Table) -> AppendTable:
    """Return the ``AppendTable`` for a table definition under ``location``."""
    return AppendTable(
        spark, table_path(location, table.name), table.columns, table.sort_by
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key.

    Parquet cannot be updated in place, so each upsert writes only the changed rows as a numbered
    version, and reads select the latest row per key. Every ``snapshot_every`` versions, a full
    snapshot is written instead to limit the number of versions a read must merge.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str]
    snapshot_every: int = 16

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert ``changes``, which must be unique by key. The latest version may be replayed."""
        if version < self.next_version() - 1:
            raise ValueError(
                f"{self.path} is past version {version}; its checkpoint may be lost"
            )
        previous_parts = self._live_parts(before=version)
        df = changes.withColumn(_VERSION, lit(version))
        part = f"{version:012d}"
        if len(previous_parts) >= self.snapshot_every:
            df = self._latest(self._versions.read(previous_parts).unionByName(df))
            part += _SNAPSHOT_SUFFIX
        self._versions.append(df, part)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self._live_parts()
        df = self._versions.read(parts)
        return (self._latest(df) if len(parts) > 1 else df).drop(_VERSION)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(map(_parse_version, self._versions.parts()), default=-1) + 1

    @property
    def _versions(self) -> AppendTable:
        return AppendTable(self.spark, self.path, {**self.columns, _VERSION: "bigint"})

    def _live_parts(self, before: float = float("inf")) -> list[str]:
        parts = [
            part for part in self._versions.parts() if _parse_version(part) < before
        ]
        snapshots = [
            index for index, part in enumerate(parts) if part.endswith(_SNAPSHOT_SUFFIX)
        ]
        return parts[max(snapshots, default=0) :]

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self.key]
        latest_values = [max_by(name, _VERSION).alias(name) for name in value_columns]
        return df.groupBy(*self.key).agg(*latest_values).select(df.columns)


def _parse_version(part: str) -> int:
    return int(part.removesuffix(_SNAPSHOT_SUFFIX))
