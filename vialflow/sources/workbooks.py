"""Read a folder of .xlsx workbooks, distributing the files across executors."""

import math
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64, zeroifnull

from vialflow.sources import xlsx

_ROWS_PER_BATCH = 10_000
_ZIPPED_BYTES_PER_TASK = 8 << 20
_TASKS_PER_CORE = 4

# Pickle the parser with the tasks so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows of every sheet of every workbook in a folder, recursively.

    Each task parses one workbook at a time. The file format limits a sheet to 1,048,576 rows.

    Returns ``workbook, sheet, is_header, cells``, where ``cells`` is an array of strings.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from parse_workbook(path.as_py(), content.as_py())
                except Exception as error:
                    raise ValueError(f"cannot read the workbook {path}") from error

    def parse_workbook(path: str, content: bytes) -> Iterator[pa.RecordBatch]:
        for sheet_name, rows in xlsx.Workbook(content).sheets():
            is_header = True
            while chunk := list(islice(rows, 1 if is_header else _ROWS_PER_BATCH)):
                metadata = {
                    "workbook": path,
                    "sheet": sheet_name,
                    "is_header": is_header,
                }
                columns = {
                    name: pa.repeat(value, len(chunk))
                    for name, value in metadata.items()
                }
                yield pa.record_batch(
                    {**columns, "cells": pa.array(chunk, pa.list_(pa.string()))}
                )
                is_header = False

    # Skip names that start with a tilde, which are lock files for open workbooks.
    reader = spark.read.options(
        pathGlobFilter="[!~]*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    workbooks = reader.format("binaryFile").load(folder)
    # Spark would pack many files into a task, and parsing costs far more than shuffling them.
    num_tasks = _estimate_task_count(workbooks)
    files_df = workbooks.select("path", "content").repartitionByRange(
        num_tasks, xxhash64("path")
    )
    return files_df.mapInArrow(
        parse_batches,
        "workbook string, sheet string, is_header boolean, cells array<string>",
    )


def _estimate_task_count(workbooks: DataFrame) -> int:
    """Estimate a task count that balances the work without scheduling a task per small file."""
    num_files, total_bytes = workbooks.agg(
        count("*"), zeroifnull(F.sum("length"))
    ).first()
    min_tasks = _TASKS_PER_CORE * workbooks.sparkSession.sparkContext.defaultParallelism
    return min(
        max(num_files, 1),
        max(min_tasks, math.ceil(total_bytes / _ZIPPED_BYTES_PER_TASK)),
    )
