"""Spark runtime helpers for session configuration, staging and concurrent job execution."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vialflow.sources import files

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column slows down building wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job over twelve tables generates more classes than the default 100-entry cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_QUERY_SETTINGS = {
    # Use a shuffled hash join when dimension partitions are this small, to avoid sorting the log.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The rows are narrow and compress well, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
_NARROW_ROW_SETTINGS = {
    # Codes and names have high cardinality, and the default Snappy codec only compresses repeats.
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep partitions small: rows take many times their on-disk size in a sort or a hash table.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_ROWS_PER_TASK = 500_000

_staged_in_block: ContextVar[list[str]] = ContextVar("staged_in_block")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for the jobs. The tuning does not affect their results."""
    options = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("vialflow").config(map=options).getOrCreate()
    apply_default_settings(spark, _QUERY_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys.

    In local mode, shuffle partitions also default to one per core instead of Spark's 200.
    """
    defaults = dict(settings)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def supplied_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Call ``apply_default_settings`` on entry and unset the applied settings on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count as it would be after ``apply_default_settings``."""
    with supplied_settings(spark, {}):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def narrow_row_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small partitions and zstd compression, unless configured otherwise."""
    return supplied_settings(spark, _NARROW_ROW_SETTINGS)


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count for narrow rows that uses all cores and fits each task in memory."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / _ROWS_PER_TASK))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which all executors must share.

    Falls back to a temporary directory only in local mode when no checkpoint directory is set.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vialflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/vialflow-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise the rows in a scratch table that is deleted when the application exits.

    This truncates lineage in a way that survives executor loss. It also gives Spark the actual
    data size, whereas ``checkpoint`` keeps an estimate whose error compounds in iterative joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    files.remove_at_exit(spark, path)
    _staged_in_block.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """Delete the tables this thread staged inside the block when it exits normally.

    With ``keep_last``, the last staged table is retained as the block's result.
    """
    staged_paths: list[str] = []
    token = _staged_in_block.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_block.reset(token)
    if keep_last and staged_paths:
        _staged_in_block.get([]).append(staged_paths.pop())
    for path in staged_paths:
        files.remove_scratch_folder(spark, path)


def stage_in_buckets(
    rows: DataFrame, key: str, buckets: int | None = None, distinct: bool = False
) -> DataFrame:
    """Stage the rows bucketed by ``key``, so that joins on that key read them without a shuffle.

    With ``distinct``, the rows are also deduplicated, reusing the bucketing shuffle.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "buckets")
    table_name = f"vialflow_{uuid.uuid4().hex}"
    buckets = buckets or get_shuffle_partitions(spark)
    repartitioned = rows.repartition(buckets, key)
    writer = (
        (repartitioned.distinct() if distinct else repartitioned)
        .write.bucketBy(buckets, key)
        .sortBy(key)
    )
    writer.format("parquet").saveAsTable(table_name, path=path)
    files.remove_at_exit(spark, path)
    staged = spark.table(table_name)
    # Bucketing requires a catalog table. It is safe to drop now: the DataFrame has resolved the
    # bucket spec, and dropping an external table leaves its files in place.
    spark.sql(f"DROP TABLE {table_name}")
    return staged


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    jobs: Mapping[str, Callable[..., T]],
    needs: Mapping[str, Iterable[str]] | None = None,
) -> dict[str, T]:
    """Run Spark actions concurrently, so that small ones do not leave the cluster idle.

    ``needs`` maps a job to its dependencies, which must precede it in ``jobs`` and whose results
    are passed as its arguments. The first failure in job order is raised after all jobs finish.
    """

    def run_job(job: Callable[..., T], dependencies: list[Future]) -> T:
        return job(*(future.result() for future in dependencies))

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        for name, job in jobs.items():
            dependencies = [
                futures[upstream] for upstream in (needs or {}).get(name, ())
            ]
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(run_job), job, dependencies
            )
    return {name: future.result() for name, future in futures.items()}
