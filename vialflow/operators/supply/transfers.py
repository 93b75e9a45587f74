"""Plan transfers of surplus batches to stations with a forecast shortfall."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    sequence,
    struct,
    zeroifnull,
)

from vialflow import defaults
from vialflow.operators import facts
from vialflow.operators.joins import lookup
from vialflow.operators.sequences import with_preceding_sum
from vialflow.operators.supply.outlook import (
    STOCK_KEY,
    count_recent_doses,
    get_usable_stock,
)
from vialflow.runtime import stage
from vialflow.sources.tables import Source, Tables, open_tables

# Block size for the range join of requests to batches, so large requests are split across tasks.
_RANKS_PER_BLOCK = 64


def stock_transfer_plan(
    spark: SparkSession,
    source: Source,
    as_of: date = defaults.STOCKTAKE_DATE,
    horizon_days: int = defaults.PLANNING_DAYS,
    history_days: int = defaults.DEMAND_HISTORY_DAYS,
) -> DataFrame:
    """Propose whole-batch transfers from stations with a surplus to stations with a shortfall.

    Demand per station and product is forecast for the next ``horizon_days`` from the usage rate
    in the ``history_days`` before ``as_of``. Each station retains its earliest-expiring batches
    until that demand is covered. Its other batches are surplus if they have arrived and do not
    expire within the horizon.

    Shortfalls are filled first within a region, defined as a supplier and the stations it
    primarily serves. Once the region has no surplus of the product, they are filled from any
    region until no shortfall or no surplus remains. Each batch is transferred at most once, and
    never to a station whose shortfall the plan has already covered.

    Returns ``batch_id, type_id, from_station, to_station, doses, expires_on, shortfall,
    same_region``; ``shortfall`` is the receiving station's shortfall before any transfers.
    """
    surplus, needs = _find_stock_imbalances(
        open_tables(spark, source), as_of, horizon_days, history_days
    )
    plan = stage(_allocate_batches(surplus, needs, ["type_id", "region"]))
    unallocated = _remaining_surplus(surplus, plan)
    for pool_key in (["type_id", "region"], ["type_id"]):
        while True:
            pools = _with_pool_join_hint(
                unallocated.select(pool_key).distinct(), pool_key
            )
            unmet = stage(
                lookup(_remaining_shortfalls(needs, plan), pools, pool_key, "left_semi")
            )
            if unmet.isEmpty():
                break
            moves = stage(_allocate_batches(unallocated, unmet, pool_key))
            plan = plan.unionByName(moves)
            unallocated = _remaining_surplus(unallocated, moves)

    return lookup(plan, _prevent_broadcast(needs), STOCK_KEY).select(
        "batch_id",
        "type_id",
        "from_station",
        col("station").alias("to_station"),
        col("doses_left").alias("doses"),
        "expires_on",
        "shortfall",
        (col("from_region") == col("region")).eqNullSafe(True).alias("same_region"),
    )


def _find_stock_imbalances(
    tables: Tables, as_of: date, horizon_days: int, history_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return surplus batches and the ``shortfall`` per station and product, with ``region``."""
    stock = stage(get_usable_stock(tables, as_of))
    forecast = ceil(col("recent_doses") * horizon_days / history_days).alias("demand")
    demand = stage(
        count_recent_doses(tables, as_of, history_days).select(*STOCK_KEY, forecast)
    )
    suppliers = stage(_find_primary_suppliers(tables, as_of))
    # A hub's surplus belongs to the region it supplies; its shortfalls belong to its supplier's.
    hubs = suppliers.select(
        col("supplier").alias("station"), col("supplier").alias("hub")
    )
    surplus = _find_surplus_batches(stock, demand, as_of + timedelta(days=horizon_days))
    surplus = lookup(surplus, _prevent_broadcast(suppliers), "station", "left")
    surplus = lookup(surplus, _prevent_broadcast(hubs.distinct()), "station", "left")
    surplus = stage(surplus.withColumn("region", coalesce("hub", "supplier")))
    needs = _remaining_shortfalls(demand.withColumn("shortfall", col("demand")), stock)
    needs = lookup(needs, _prevent_broadcast(suppliers), "station", "left")
    needs = stage(needs.withColumnRenamed("supplier", "region"))
    return surplus, needs


def _find_primary_suppliers(tables: Tables, as_of: date) -> DataFrame:
    """Find each station's ``supplier``: the most frequent origin of its inbound transports."""
    return (
        facts.moves(tables)
        .filter(col("departed_on") < as_of)
        .groupBy(col("to_station").alias("station"), "from_station")
        .count()
        .groupBy("station")
        .agg(F.max(struct("count", "from_station"))["from_station"].alias("supplier"))
    )


def _find_surplus_batches(
    stock: DataFrame, demand: DataFrame, horizon_end: date
) -> DataFrame:
    """Find the transferable batches left after covering each station's demand in expiry order."""
    # On equal expiry dates, retain in-transit batches first because they cannot be transferred.
    ranked = stock.withColumn("turn", struct("expires_on", ~col("under_way")))
    ranked = with_preceding_sum(
        ranked,
        col("doses_left"),
        per=STOCK_KEY,
        order="turn",
        identity="batch_id",
        name="sooner",
    )
    return (
        lookup(ranked, _prevent_broadcast(demand), STOCK_KEY, "left")
        .filter(col("sooner") >= zeroifnull("demand"))
        .filter(~col("under_way") & (col("expires_on") >= horizon_end))
        .select(stock.columns)
    )


def _remaining_surplus(surplus: DataFrame, moves: DataFrame) -> DataFrame:
    """Return unallocated surplus batches, staged because allocation reads them repeatedly."""
    return stage(surplus.join(_prevent_broadcast(moves), "batch_id", "left_anti"))


def _remaining_shortfalls(needs: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the shortfalls that remain after subtracting the doses in the given batches."""
    supply = batches.groupBy(STOCK_KEY).agg(F.sum("doses_left").alias("supply"))
    return (
        needs.join(_prevent_broadcast(supply), STOCK_KEY, "left")
        .withColumn("shortfall", col("shortfall") - zeroifnull("supply"))
        .filter(col("shortfall") > 0)
        .drop("supply")
    )


def _allocate_batches(
    surplus: DataFrame, needs: DataFrame, pool_key: Sequence[str]
) -> DataFrame:
    """Allocate surplus batches to shortfalls within each pool, avoiding a cross join.

    Batches are bucketed by size in powers of two. A station requests one batch from the smallest
    bucket guaranteed to cover its shortfall, or else the minimum number it could need from the
    largest bucket. Within each bucket, requests are ranked by lowest demand coverage and batches
    by earliest expiry. Each request spans a range of ranks and receives the batches in that range.
    """
    bucket_key = [*pool_key, "size"]
    batches = surplus.withColumn("size", floor(log2("doses_left")))
    bucket_stats = batches.groupBy(bucket_key).agg(
        F.min("doses_left").alias("smallest"),
        F.max("doses_left").alias("largest"),
        count("*").alias("offered"),
    )
    excess = col("smallest") - col("shortfall")
    min_batches_needed = ceil(col("shortfall") / col("largest"))
    batch_count = least(min_batches_needed, "offered").alias("count")
    coverage_percent = floor(100 - 100 * col("shortfall") / col("demand")).alias(
        "cover"
    )
    requests = (
        lookup(needs, _with_pool_join_hint(bucket_stats, pool_key), pool_key)
        .groupBy(*pool_key, "station", coverage_percent)
        .agg(
            F.min(struct(excess < 0, F.abs(excess), "size", batch_count)).alias("best")
        )
        .select(*pool_key, "station", "cover", "best.size", "best.count")
    )
    requests = with_preceding_sum(
        requests,
        col("count"),
        per=bucket_key,
        order="cover",
        identity="station",
        name="ahead",
    )
    first_rank = col("ahead")
    last_rank = col("ahead") + col("count") - 1
    blocks = explode(sequence(_block(first_rank), _block(last_rank))).alias("block")
    ranges = _prevent_broadcast(
        requests.select(*bucket_key, "station", "ahead", "count", blocks)
    )
    ranked_batches = with_preceding_sum(
        batches,
        lit(1),
        per=bucket_key,
        order="expires_on",
        identity="batch_id",
        name="place",
    ).withColumns({"from_station": col("station"), "from_region": col("region")})
    return (
        ranked_batches.drop("station")
        .withColumn("block", _block(col("place")))
        .join(ranges, [*bucket_key, "block"])
        .filter(col("place").between(first_rank, last_rank))
        .select(
            "batch_id",
            "from_station",
            "from_region",
            *STOCK_KEY,
            "doses_left",
            "expires_on"
        )
    )


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the number of stations or batches.

    Its files look small, so Spark would otherwise broadcast it through the driver in every
    allocation round.
    """
    return df.hint("merge")


def _with_pool_join_hint(df: DataFrame, pool_key: Sequence[str]) -> DataFrame:
    """Prevent broadcast for regional pools, as regions grow in number but products do not."""
    return _prevent_broadcast(df) if "region" in pool_key else df


def _block(rank: Column) -> Column:
    return floor(rank / _RANKS_PER_BLOCK)
