"""Track vaccine batch locations from the transport log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date

from vialflow.operators import facts
from vialflow.schema import TRANSPORTS
from vialflow.sources.tables import Source
from vialflow.streaming.jobs import TriggerOptions, open_streams, upsert_stream


def stream_batch_locations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert each registered batch's latest logged location into ``live_batch_locations``.

    The latest arrival is selected, with ties broken by latest departure, then by destination in
    ascending order. Rerunning the job with the same ``output`` resumes from its checkpoint.

    Returns the stored ``batch_id, to_station, arrived_on, recorded_station, misplaced``.
    """
    tables = open_streams(spark, source, pace, TRANSPORTS)
    sort_key = struct(-unix_date("arrived_on"), -unix_date("departed_on"), "to_station")
    batches = tables["batches"].select(
        "batch_id", col("station").alias("recorded_station")
    )
    locations = (
        facts.get_transport_records(tables)
        .groupBy("batch_id")
        .agg(
            F.min(sort_key)["to_station"].alias("to_station"),
            F.max("arrived_on").alias("arrived_on"),
        )
        .join(batches.withColumn("registered", lit(True)), "batch_id", "left")
        .withColumn("misplaced", col("to_station") != col("recorded_station"))
    )
    return upsert_stream(
        locations,
        "live_batch_locations",
        ["batch_id"],
        output,
        pace,
        finish=lambda changes: changes.filter("registered").drop("registered"),
    )
