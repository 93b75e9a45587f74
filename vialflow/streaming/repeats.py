"""Map-side pre-aggregation for streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_nearby_duplicates(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    On a stream, ``distinct`` shuffles every row, so a record that a faulty producer keeps resending
    would skew a single task. After this step, at most one copy per Arrow batch is shuffled.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
