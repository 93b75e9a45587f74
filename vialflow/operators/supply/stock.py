"""Stock levels by station and product, and wastage due to expiry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from vialflow import defaults
from vialflow.functions.dates import month_start
from vialflow.functions.values import all_not_null, sum_where
from vialflow.operators import facts
from vialflow.operators.joins import anti_join, lookup
from vialflow.operators.sequences import running_total
from vialflow.sources.tables import Source, Tables, open_tables


def stock_by_station_and_type(spark: SparkSession, source: Source) -> DataFrame:
    """Compute remaining doses per station and product, counting batches where they were used.

    A batch counts in full at every station that used it, minus the doses administered there. A
    batch with no sessions counts at its recorded station, and a batch with only unattended
    sessions is excluded. Use ``stock_corrected`` to count every batch exactly once. Expiry is
    ignored.

    Returns ``station, type_id, doses_left``.
    """
    tables = open_tables(spark, source)
    used_batches = (
        facts.get_attended_sessions(tables)
        .filter(all_not_null(["amount", "type_id", "recorded_station"]))
        .groupBy("station", "batch_id", "type_id", "amount")
        .agg(F.sum("attendees").alias("given"))
    )
    unscheduled_batches = anti_join(
        _complete_batches(tables), tables["sessions"], "batch_id"
    )
    return (
        used_batches.unionByName(unscheduled_batches, allowMissingColumns=True)
        .groupBy("station", "type_id")
        .agg(F.sum(col("amount") - zeroifnull("given")).alias("doses_left"))
    )


def stock_by_station(spark: SparkSession, source: Source) -> DataFrame:
    """Sum ``stock_by_station_and_type`` across products.

    Returns ``station, doses_left``.
    """
    return sum_over_products(stock_by_station_and_type(spark, source))


def stock_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Compute remaining doses per station and product, counting each batch once.

    Batches count at their recorded station, so the totals reconcile to doses supplied minus doses
    administered. Expiry is ignored.

    Returns ``station, type_id, doses_left, station_total``.
    """
    tables = open_tables(spark, source)
    return (
        with_doses_left(_complete_batches(tables), facts.get_attended_sessions(tables))
        .groupBy("station", "type_id")
        .agg(F.sum("doses_left").alias("doses_left"))
        .withColumn(
            "station_total", F.sum("doses_left").over(Window.partitionBy("station"))
        )
    )


def station_stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Build a daily stock ledger per station from arrivals, departures and administered doses.

    Each transport counts as the batch's full amount. There is no opening balance, so a station
    with only outbound transports, such as a depot, has a negative balance.

    Returns ``station, ledger_on, received, sent, given, balance``.
    """
    tables = open_tables(spark, source)
    amounts = (
        tables["batches"].select("batch_id", "amount").filter(col("amount").isNotNull())
    )
    transport_entries = lookup(facts.moves(tables), amounts, "batch_id").selectExpr(
        "stack(2, 'received', to_station, arrived_on, 'sent', from_station, departed_on)"
        " AS (kind, station, ledger_on)",
        "amount",
    )
    dose_entries = facts.doses(tables).selectExpr(
        "'given' AS kind", "station", "held_on AS ledger_on", "1 AS amount"
    )
    totals = [
        sum_where("amount", col("kind") == kind).alias(kind)
        for kind in ("received", "sent", "given")
    ]
    net_change = col("received") - col("sent") - col("given")
    return (
        transport_entries.unionByName(dose_entries)
        .groupBy("station", "ledger_on")
        .agg(*totals)
        .withColumn("balance", running_total(net_change, "ledger_on", per=["station"]))
    )


def expiry_wastage(
    spark: SparkSession, source: Source, as_of: date = defaults.STOCKTAKE_DATE
) -> DataFrame:
    """Sum the doses that expired unused before ``as_of``, per product and expiry month.

    Doses administered after expiry do not reduce wastage, and overdrawn batches contribute zero.

    Returns ``type_id, expiry_month, batch_count, supplied, wasted, wasted_share``.
    """
    tables = open_tables(spark, source)
    expired_batches = tables["batches"].filter(
        (col("amount") > 0) & col("type_id").isNotNull() & (col("expires_on") < as_of)
    )
    sessions = facts.get_attended_sessions(tables).filter(
        col("held_on") <= col("expires_on")
    )
    return (
        with_doses_left(expired_batches, sessions)
        .groupBy("type_id", month_start("expires_on").alias("expiry_month"))
        .agg(
            count("*").alias("batch_count"),
            F.sum("amount").alias("supplied"),
            sum_where("doses_left", col("doses_left") > 0).alias("wasted"),
        )
        .withColumn("wasted_share", col("wasted") / col("supplied"))
    )


def overdrawn_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Find batches whose logged doses exceed their amount, indicating an error in either value.

    Returns ``batch_id, amount, given, overdrawn_on``; ``overdrawn_on`` is the first date on which
    the amount was exceeded.
    """
    return (
        facts.get_attended_sessions(open_tables(spark, source))
        .groupBy("batch_id", "amount", "held_on")
        .agg(F.sum("attendees").alias("attendees"))
        .withColumn("given", running_total("attendees", "held_on", per=["batch_id"]))
        .filter(col("given") > col("amount"))
        .groupBy("batch_id", "amount")
        .agg(F.max("given").alias("given"), F.min("held_on").alias("overdrawn_on"))
    )


def sum_over_products(stock: DataFrame) -> DataFrame:
    """Derive ``stock_by_station`` from the output of ``stock_by_station_and_type``."""
    return stock.groupBy("station").agg(F.sum("doses_left").alias("doses_left"))


def with_doses_left(batches: DataFrame, attended_sessions: DataFrame) -> DataFrame:
    """Add ``doses_left``: each batch's amount minus its attendees in the given sessions."""
    batch_usage = attended_sessions.groupBy("batch_id").agg(
        F.sum("attendees").alias("drawn")
    )
    return (
        batches.join(batch_usage, "batch_id", "left")
        .withColumn("doses_left", col("amount") - zeroifnull("drawn"))
        .drop("drawn")
    )


def _complete_batches(tables: Tables) -> DataFrame:
    return tables["batches"].filter(all_not_null(["amount", "type_id", "station"]))
