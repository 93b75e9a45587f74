"""Iterative graph algorithms using joins and aggregations. Edges have ``src`` and ``dst`` columns.

Each iteration is staged to truncate lineage, so query plans stay small and losing an executor
only requires recomputing one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from vialflow.operators.joins import lookup
from vialflow.runtime import stage

_EDGE_COLUMNS = ("src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into its minimum-hash neighbour, shrinking the graph by a constant factor regardless of
    topology. Chains converge in O(log n) iterations, and the neighbours of a high-degree node are
    never collected.
    """
    edges = stage(edges.select("src", "dst"))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(stage(_find_min_neighbours(edges, seed=len(mappings))))
        edges = stage(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = lookup(mapping, final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def shortest_paths(edges: DataFrame, origin: str) -> DataFrame:
    """Compute the minimum total ``weight`` from ``origin`` to every other reachable node.

    Weights must be non-negative integers. Each iteration relaxes only the outgoing edges of nodes
    updated in the previous iteration, until no path improves.

    Returns ``node, distance, hops``, breaking distance ties by fewest hops.
    """
    edges = stage(edges.filter(col("dst") != origin))
    initial_path = struct(
        col("weight").cast("long").alias("distance"), lit(1).alias("hops")
    )
    extended_path = struct(
        (col("best.distance") + col("weight")).alias("distance"),
        (col("best.hops") + 1).alias("hops"),
    )
    candidates = edges.filter(col("src") == origin).select(
        "dst", initial_path.alias("offer")
    )
    paths = candidates.limit(0).withColumnRenamed("offer", "best")
    while True:
        best, new = F.min("best"), F.min("offer")
        state = stage(
            paths.unionByName(candidates, allowMissingColumns=True)
            .groupBy("dst")
            .agg(
                least(best, new).alias("best"),
                (best.isNull() | (new < best)).alias("new"),
            )
        )
        paths = state.drop("new")
        frontier = state.filter("new").withColumnRenamed("dst", "src")
        if frontier.isEmpty():
            return paths.select(col("dst").alias("node"), "best.distance", "best.hops")
        candidates = lookup(edges, frontier, "src").select(
            "dst", extended_path.alias("offer")
        )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in _EDGE_COLUMNS
    ]
    return (
        edges.withColumn("node", explode(array(*_EDGE_COLUMNS)))
        .groupBy("node")
        .agg(F.min(least(*ranked_endpoints))["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        labelled_edges = lookup(
            edges, mapping.withColumnRenamed("node", endpoint), endpoint
        )
        edges = labelled_edges.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        edges.filter(col("src") != col("dst"))
        .select(
            least(*_EDGE_COLUMNS).alias("src"), greatest(*_EDGE_COLUMNS).alias("dst")
        )
        .distinct()
    )
