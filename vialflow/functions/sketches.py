"""Bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
_LOG2_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a string column into a mergeable HyperLogLog sketch.

    Values are hashed first so that empty strings, which the sketch would skip, are counted.
    """
    return hll_sketch_agg(xxhash64(column), _LOG2_REGISTERS)
