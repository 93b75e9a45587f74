"""Read CSV files as sheets: a header row followed by rows of string cells."""

import csv
import io
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vialflow.runtime import stage

_ROWS_PER_BATCH = 10_000


class Sheets(NamedTuple):
    """Headers and data rows of sheets whose columns and column order may differ.

    Both DataFrames have the columns ``sheet_id`` and ``cells`` (an array of strings). ``headers``
    has one row per sheet.
    """

    headers: DataFrame
    rows: DataFrame


def read_text_sheets(spark: SparkSession, path: str) -> Sheets:
    """Read UTF-8 CSV files with per-file headers, preserving cell values exactly.

    Spark's CSV reader would apply one file's header to all files, truncate rows to that width and
    alter line breaks inside values. Values may span lines, so each file is parsed by a single
    task. Spark limits each file to 2 GB.
    """

    def parse_csv(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for sheet_id, content in zip(batch["path"], batch["content"]):
                data = pa.BufferReader(content.as_buffer())
                text = io.TextIOWrapper(data, "utf-8-sig", errors="replace", newline="")
                records, is_header = filter(None, csv.reader(text)), True
                while chunk := list(
                    islice(records, 1 if is_header else _ROWS_PER_BATCH)
                ):
                    metadata = [
                        pa.repeat(value, len(chunk)) for value in (sheet_id, is_header)
                    ]
                    yield pa.record_batch(
                        [*metadata, chunk], ["sheet_id", "is_header", "cells"]
                    )
                    is_header = False

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = files.mapInArrow(
        parse_csv, "sheet_id string, is_header boolean, cells array<string>"
    )
    records = stage(records, partition_by=["is_header"])
    headers = records.filter("is_header")
    rows = records.filter("NOT is_header")
    return Sheets(headers.drop("is_header"), rows.drop("is_header"))
