"""Batch location and chain-of-custody reports based on the batches table and transport log."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lag, lead, lit, struct, when

from vialflow.functions.values import any_of
from vialflow.operators import facts
from vialflow.operators.joins import latest_per_key, lookup
from vialflow.runtime import stage
from vialflow.sources.tables import Source, Tables, open_tables

# Optional key in a Tables mapping that holds the precomputed latest arrivals.
_LATEST_ARRIVALS = "latest arrivals"


def batches_in_place(spark: SparkSession, source: Source) -> DataFrame:
    """Find batches whose latest logged arrival is at their recorded station.

    Transports tied for the latest date each produce a row. Batches with no transports are excluded.

    Returns ``batch_id, station, to_station``.
    """
    latest_arrivals = _latest_arrivals(open_tables(spark, source))
    return latest_arrivals.filter(col("station") == col("to_station"))


def batches_misplaced(spark: SparkSession, source: Source) -> DataFrame:
    """Find batches whose latest logged arrival is not at their recorded station.

    Transports tied for the latest date each produce a row. The recorded station must exist in
    the stations table.

    Returns ``batch_id, station, to_station, phone``; ``phone`` belongs to the recorded station.
    """
    tables = open_tables(spark, source)
    misplaced = _latest_arrivals(tables).filter(col("station") != col("to_station"))
    return lookup(misplaced, tables["stations"], "station").select(
        *misplaced.columns, "phone"
    )


def session_batch_whereabouts(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the transport log places each session's batch at its station on that date.

    The status is ``on_site`` or ``elsewhere`` based on the batch's latest arrival on or before
    the session date, and ``no_record`` if there is no such arrival.

    Returns ``held_on, station, batch_id, last_arrival, status``.
    """
    tables = open_tables(spark, source)
    sessions = facts.get_session_batches(tables).select(*facts.SESSION_KEY, "batch_id")
    arrivals = facts.get_transport_records(tables).select(
        "batch_id",
        col("arrived_on").alias("last_arrival"),
        col("to_station").alias("station"),
    )
    # Aggregate to one row per batch and date before forward-filling, to bound the window size.
    batch_window = Window.partitionBy("batch_id").orderBy("held_on")
    arrival_timeline = (
        arrivals.withColumn("held_on", col("last_arrival"))
        .unionByName(sessions, allowMissingColumns=True)
        .groupBy("batch_id", "held_on")
        .agg(F.max("last_arrival").alias("last_arrival"))
        .withColumn("last_arrival", F.max("last_arrival").over(batch_window))
    )
    session_arrivals = lookup(sessions, arrival_timeline, ["batch_id", "held_on"])
    destinations = arrivals.distinct().withColumn("arrived_here", lit(True))
    status = (
        when(col("last_arrival").isNull(), "no_record")
        .when(col("arrived_here"), "on_site")
        .otherwise("elsewhere")
    )
    return session_arrivals.join(destinations, arrivals.columns, "left").select(
        *sessions.columns, "last_arrival", status.alias("status")
    )


def transport_chain_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find transports that break a batch's chain of custody.

    ``wrong_origin``: the origin differs from the previous transport's destination.
    ``left_early``: the departure is before the previous transport's arrival.
    ``backwards``: the arrival is before the transport's own departure.

    Returns ``batch_id, from_station, to_station, departed_on, arrived_on`` and the three flags.
    """
    flags = {
        "wrong_origin": col("from_station") != col("preceding.to_station"),
        "left_early": col("departed_on") < col("preceding.arrived_on"),
        "backwards": col("arrived_on") < col("departed_on"),
    }
    return (
        _with_previous_transport(facts.moves(open_tables(spark, source)))
        .filter(any_of(flags.values()))
        .withColumns({name: flag.eqNullSafe(True) for name, flag in flags.items()})
        .select(
            "batch_id",
            "from_station",
            "to_station",
            "departed_on",
            "arrived_on",
            *flags
        )
    )


def expired_dose_recall(spark: SparkSession, source: Source) -> DataFrame:
    """List patients to recall because they received a dose from an expired batch.

    Returns ``patient_id, held_on, station, batch_id, days_expired, name, phone, dosed_again``,
    with the patient's name, the station's phone and whether the patient received a later dose.
    """
    tables = open_tables(spark, source)
    sessions = facts.get_session_batches(tables).filter(
        col("held_on") > col("expires_on")
    )
    doses = (
        lookup(facts.doses(tables), sessions, facts.SESSION_KEY)
        .withColumn("days_expired", datediff("held_on", "expires_on"))
        .select("patient_id", *facts.SESSION_KEY, "batch_id", "days_expired")
    )
    patients = (
        facts.get_dose_records(tables)
        .groupBy("patient_id")
        .agg(F.max("held_on").alias("last_on"))
        .join(tables["patients"], "patient_id", "left")
    )
    contacts = lookup(
        lookup(doses, patients, "patient_id"), tables["stations"], "station", "left"
    )
    dosed_again = (col("last_on") > col("held_on")).alias("dosed_again")
    return contacts.select(*doses.columns, "name", "phone", dosed_again)


def with_staged_arrivals(tables: Tables) -> Tables:
    """Return the tables with each batch's latest arrivals staged for reuse across reports."""
    return ChainMap({_LATEST_ARRIVALS: stage(_latest_arrivals(tables))}, tables)


def _latest_arrivals(tables: Tables) -> DataFrame:
    if _LATEST_ARRIVALS in tables:
        return tables[_LATEST_ARRIVALS]
    latest = latest_per_key(facts.moves(tables), "batch_id", "arrived_on")
    return lookup(latest, tables["batches"], "batch_id").select(
        "batch_id", "station", "to_station"
    )


def _with_previous_transport(transports: DataFrame) -> DataFrame:
    """Add the batch's previous transport as ``preceding``, without sorting a batch in one task.

    Transports are first grouped by batch and dates, and ordered within each group. Only each
    group's first and last rows then share a batch-level window partition, where the first row
    gets its predecessor from the previous group. Interior rows are spread out by a hash salt.
    """
    date_cols = ["departed_on", "arrived_on"]
    station_cols = ["from_station", "to_station"]
    arrival = struct("to_station", "arrived_on")
    window = Window.partitionBy("batch_id", *date_cols).orderBy(*station_cols)
    is_interior = (
        lag(arrival).over(window).isNotNull() & lead(arrival).over(window).isNotNull()
    )
    boundary_window = Window.partitionBy("batch_id", "set_aside").orderBy(
        *date_cols, *station_cols
    )
    return (
        transports.withColumn("preceding", lag(arrival).over(window))
        .withColumn("set_aside", when(is_interior, F.hash(*date_cols, *station_cols)))
        .withColumn(
            "preceding", coalesce("preceding", lag(arrival).over(boundary_window))
        )
        .drop("set_aside")
    )
