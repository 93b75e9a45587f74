"""Transit times and shortest paths for transport routes between stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when, zeroifnull

from vialflow import defaults
from vialflow.operators import facts
from vialflow.operators.graphs import shortest_paths
from vialflow.operators.joins import lookup
from vialflow.sources.tables import Source, open_tables

ROUTE_KEY = ["from_station", "to_station"]


def route_transit_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the volume and transit time in days for each directed route.

    Returns ``from_station, to_station, moves, doses_moved, mean_days, p90_days, max_days``.
    """
    tables = open_tables(spark, source)
    amounts = tables["batches"].select("batch_id", "amount")
    # Compute the exact percentile from a histogram with one row per route and transit time.
    histogram = (
        lookup(_with_transit_days(facts.moves(tables)), amounts, "batch_id", "left")
        .groupBy(*ROUTE_KEY, "days")
        .agg(count("*").alias("moves"), F.sum(zeroifnull("amount")).alias("doses"))
    )
    window = Window.partitionBy(ROUTE_KEY)
    cumulative = F.sum("moves").over(window.orderBy("days"))
    total = F.sum("moves").over(window)
    return (
        histogram.withColumn("covers_90", cumulative * 10 >= total * 9)
        .groupBy(ROUTE_KEY)
        .agg(
            F.sum("moves").alias("moves"),
            F.sum("doses").alias("doses_moved"),
            (F.sum(col("days") * col("moves")) / F.sum("moves")).alias("mean_days"),
            F.min(when(col("covers_90"), col("days"))).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def fastest_supply_routes(
    spark: SparkSession, source: Source, origin: str = defaults.DEPOT
) -> DataFrame:
    """Find the shortest transit time from ``origin`` to each station over previously used routes.

    Each route is weighted by its minimum observed transit days, with no wait between legs.

    Returns ``station, transit_days, legs``, with the fewest legs among the fastest paths.
    """
    routes = (
        _with_transit_days(facts.get_transport_records(open_tables(spark, source)))
        .groupBy(col("from_station").alias("src"), col("to_station").alias("dst"))
        .agg(F.min("days").alias("weight"))
    )
    return shortest_paths(routes, origin).toDF("station", "transit_days", "legs")


def _with_transit_days(transports: DataFrame) -> DataFrame:
    transit_times = transports.withColumn("days", datediff("arrived_on", "departed_on"))
    return transit_times.filter(col("days") >= 0)
