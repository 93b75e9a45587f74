"""Helpers for running NumPy code on executors over Arrow batches that fit in memory."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHUNK_BYTES = 2**20
_CHUNK_ROWS = 2048
_MAX_REUSED_BLOCK_BYTES = 31 * 2**20


def _enable_memory_reuse() -> None:
    """Make the C allocator reuse memory for NumPy temporaries, avoiding repeated page faults.

    glibc retains freed memory up to twice the largest block freed so far and returns the rest to
    the OS. Allocating and freeing one large block raises that threshold.
    """
    np.empty(_MAX_REUSED_BLOCK_BYTES, np.uint8)


def _release_unused_memory() -> None:
    """Release unused Arrow and C allocator memory, since workers are reused across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices covering about ``chunk_bytes`` each, never splitting an individual text."""
    _enable_memory_reuse()
    start = size = 0
    for end, length in enumerate(
        pc.binary_length(texts).fill_null(0).to_numpy().tolist(), 1
    ):
        size += length
        if size >= chunk_bytes or end - start == _CHUNK_ROWS or end == len(texts):
            yield slice(start, end)
            start, size = end, 0
    _release_unused_memory()


def apply_text_udf(
    func: Callable[..., Sequence],
    schema_ddl: str,
    *extra_cols: Column,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column and ``extra_cols`` as an Arrow UDF returning a struct.

    ``func`` takes one Arrow array per input and returns one sequence per field in ``schema_ddl``.
    """
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for chunk in text_chunks(inputs[0], chunk_bytes):
                columns = func(*(column[chunk] for column in inputs))
                yield pa.record_batch(list(columns), arrow_schema).to_struct_array()

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF a second time.
    return process_chunks.asNondeterministic()(
        struct(col("text").cast("string"), *extra_cols)
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows as named tuples to ``func``, which yields columnar batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    record_cls = namedtuple("Record", df.columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _enable_memory_reuse()
        records = (
            record_cls(*values)
            for batch in batches
            for offset in range(0, len(batch), _CHUNK_ROWS)
            for values in zip(*batch.slice(offset, _CHUNK_ROWS).to_pydict().values())
        )
        for columns in func(records):
            yield pa.record_batch(list(columns), arrow_schema)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group and return the rows it yields.

    The caller must ensure that each group fits in memory. Unlike ``applyInArrow``, this sends many
    small groups to Python in one batch.
    """

    def process_groups(records: Iterator) -> Iterator[Sequence]:
        groups = groupby(records, attrgetter(*keys))
        results = (result for _, group in groups for result in func(list(group)))
        while batch := list(islice(results, _CHUNK_ROWS)):
            yield [list(column) for column in zip(*batch)]

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema_ddl
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)
