"""Shared sources, sinks, checkpointing and trigger options for streaming jobs."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vialflow.runtime import (
    create_literal_df,
    new_scratch_path,
    supplied_settings,
    temporary_stages,
)
from vialflow.schema import Table
from vialflow.sources.store import UpsertTable, table_path
from vialflow.sources.tables import Source, Tables, open_tables

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger interval and micro-batch size for a streaming job.

    Attributes:
        interval: a processing-time interval, such as ``"1 minute"``, to run until stopped. If
            unset, the job processes the available data and returns; the next run resumes there.
        max_bytes: the input size at which no more files are added to a micro-batch.
    """

    interval: str | None = None
    max_bytes: int = 64 * 1024**3


def open_streams(
    spark: SparkSession, source: Source, options: TriggerOptions, *logs: Table
) -> Tables:
    """Open a folder's tables, reading the given raw logs as file streams.

    A mapping is returned unchanged, so the logs can come from any streaming source.
    """
    if isinstance(source, Mapping):
        return source
    # The braces make the path a glob, which can match either a single file or a folder.
    streams = {
        log.name: spark.readStream.schema(log.raw_schema)
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=options.max_bytes,
            maxFileAge="36500d",
        )
        .parquet(table_path(source, f"{{{log.name}}}"))
        for log in logs
    }
    return ChainMap(streams, open_tables(spark, source))


def append_streams(
    streams: Mapping[str, DataFrame], output: str | None, options: TriggerOptions
) -> dict[str, DataFrame]:
    """Append each stream exactly once to the table of the same name and return the tables."""
    spark = next(iter(streams.values())).sparkSession
    output = output or new_scratch_path(spark, "stream")
    writers = {
        name: df.writeStream.format("parquet").option("path", table_path(output, name))
        for name, df in streams.items()
    }
    _run_queries(spark, writers, output, options)
    return {
        name: spark.read.schema(df.schema).parquet(table_path(output, name))
        for name, df in streams.items()
    }


def upsert_stream(
    aggregates: DataFrame,
    name: str,
    key: Sequence[str],
    output: str | None,
    options: TriggerOptions,
    finish: Callable[[DataFrame], DataFrame] = lambda changes: changes,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a table, and return that table.

    ``finish`` filters and transforms the changed rows before each write. The micro-batch ID is
    used as the table version, so a batch replayed after a restart overwrites its earlier output.
    """
    spark = aggregates.sparkSession
    output = output or new_scratch_path(spark, "stream")
    empty_df = create_literal_df(spark, [], aggregates.schema.toDDL())
    table = UpsertTable(
        spark, table_path(output, name), dict(finish(empty_df).dtypes), key
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        with temporary_stages(spark):
            table.upsert(finish(changes), batch_id)

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    _run_queries(spark, {name: writer}, output, options)
    return table.read()


def _run_queries(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    output: str,
    options: TriggerOptions,
) -> None:
    """Run the queries concurrently until all terminate. If one fails, stop the others."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        running = []
        # Queries copy the session config on start, so it can be restored immediately afterwards.
        with supplied_settings(spark, _STATE_SETTINGS):
            for name, writer in writers.items():
                checkpoint = f"{output}/checkpoints/{name}"
                running.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                stack.callback(running[-1].stop)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
