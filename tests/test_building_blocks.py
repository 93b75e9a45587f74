"""Test join, sequence and graph operators against brute-force results and with skewed keys."""

import heapq
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from tests.programmes import day
from tests.support import assert_rows, get_physical_plan, collect_tuples, settings
from vialflow.operators.graphs import connected_components, shortest_paths
from vialflow.operators.joins import (
    anti_join,
    flag_events_in_window,
    latest_per_key,
    lookup,
    split_duplicate_candidates,
)
from vialflow.operators.sequences import with_preceding_sum, with_row_index
from vialflow.runtime import create_literal_df

# Scale the AQE thresholds down to test-sized data and disable automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_for_hot_key(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    skewed_df = spark.range(0, 150_000, numPartitions=16).select(key, "id")
    lookup_df = spark.range(9000).groupBy((col("id") % 4000).alias("key")).count()
    with settings(spark, CLUSTER_LIKE_CONF):
        totals_df = lookup(skewed_df, lookup_df, "key", how).groupBy("key").sum()
        assert_rows(
            totals_df,
            collect_tuples(skewed_df.join(lookup_df, "key", how).groupBy("key").sum()),
        )
        assert "skew=true" in get_physical_plan(totals_df)


def test_anti_join_keeps_left_null_keys_and_ignores_right_null_keys(spark):
    left_df = create_literal_df(spark, [("a",), ("b",), (None,)], "key string")
    right_df = create_literal_df(spark, [("a",), ("a",), (None,)], "key string")
    assert_rows(anti_join(left_df, right_df, "key"), [("b",), (None,)])


def test_latest_per_key_keeps_ties(spark):
    rows = [("a", 1, "old"), ("a", 2, "x"), ("a", 2, "y"), ("b", 1, "only")]
    df = create_literal_df(spark, rows, "key string, version int, note string")
    assert_rows(latest_per_key(df, "key", "version"), rows[1:])


@pytest.mark.parametrize("words, fewest_single", [(1, 0), (1 << 19, 890)])
def test_duplicate_keys_are_never_classified_as_unique(
    spark, monkeypatch, words, fewest_single
):
    monkeypatch.setattr("vialflow.operators.joins._BITMAP_WORDS", words)
    rows = list(enumerate([*range(1000), *range(100), None, None]))
    df = create_literal_df(spark, rows, "item int, key int")
    unique_df, candidates_df = split_duplicate_candidates(df, ["key"])
    assert_rows(unique_df.union(candidates_df), rows)
    keys = {key for _, key in collect_tuples(unique_df)}
    assert keys <= set(range(100, 1000)) and len(keys) >= fewest_single


@pytest.mark.parametrize("days", [1, 2, 8, 14])
def test_window_flags_match_brute_force(spark, days):
    rng = random.Random(days)
    # Use dates around the Unix epoch to cover negative bucket indexes.
    dates = [
        day("01-01").replace(year=1970) + timedelta(days=n) for n in range(-25, 25)
    ]
    starts = [(key, start) for key in "abcd" for start in dates]
    events = [(rng.choice("abc"), rng.choice(dates)) for _ in range(10)]
    flagged_df = flag_events_in_window(
        create_literal_df(spark, starts, "key string, start date"),
        create_literal_df(spark, events * 2, "key string, happened date"),
        key="key",
        start=col("start"),
        days=days,
        event_day="happened",
        flag="hit",
    )
    expected = [
        (
            key,
            start,
            any(
                key == k and 0 <= (event_date - start).days < days
                for k, event_date in events
            ),
        )
        for key, start in starts
    ]
    assert_rows(flagged_df, expected)


def test_row_index_is_contiguous_across_uneven_and_split_files(spark):
    df = spark.range(0, 30_000, numPartitions=7).filter("id < 9000 OR id % 10 = 0")
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4k", "parquet.block.size": "4096"}
    ):
        indexed_rows = collect_tuples(with_row_index(df))
    assert sorted(index for index, _ in indexed_rows) == list(range(df.count()))
    assert sorted((value,) for _, value in indexed_rows) == collect_tuples(df)


def test_preceding_sums_are_ordered_and_contiguous(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("ab"), rng.randrange(3), item, rng.randrange(1, 9))
        for item in range(4000)
    ]
    df = create_literal_df(spark, rows, "pool string, turn int, item int, size int")
    totals_df = with_preceding_sum(
        df, col("size"), per=["pool"], order="turn", identity="item", name="before"
    )
    running_totals = {"a": 0, "b": 0}
    for pool, _, _, size, preceding_sum in collect_tuples(
        totals_df.orderBy("turn", "before")
    ):
        assert preceding_sum == running_totals[pool]
        running_totals[pool] += size
    assert sum(running_totals.values()) == sum(row[3] for row in rows)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(400)]
    star = [("h", f"h{n}") for n in range(400)]
    edges_df = create_literal_df(
        spark, [*chain, *star, *star[:5], ("s", "s")], "src string, dst string"
    )
    labels = collect_tuples(connected_components(edges_df))
    assert len(labels) == len(dict(labels)) == 803
    assert all(node[0] == component[0] for node, component in labels)
    assert len({component for _, component in labels}) == 3


def test_shortest_paths_match_dijkstra(spark):
    rng = random.Random(3)
    nodes = [f"n{number}" for number in range(40)]
    edges = [
        (rng.choice(nodes), rng.choice(nodes), rng.randrange(4)) for _ in range(110)
    ]
    edges += [("n0", "n1", 0), ("n1", "n0", 0), ("island", "n0", 1)]
    min_costs, queue = {}, [(0, 0, "n0")]
    while queue:
        distance, hops, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = (distance, hops)
            for src, dst, weight in edges:
                if src == node:
                    heapq.heappush(queue, (distance + weight, hops + 1, dst))
    paths_df = shortest_paths(
        create_literal_df(spark, edges, "src string, dst string, weight int"), "n0"
    )
    assert_rows(
        paths_df, [(node, *cost) for node, cost in min_costs.items() if node != "n0"]
    )
