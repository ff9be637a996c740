"""Tests of join, window and graph operators against reference implementations on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.operators.forests import resolve_roots
from eventlake.operators.joins import join_lookup
from eventlake.operators.ordered import SlicedOrder
from tests.brute_force import find_connected_components, walk_to_root
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_splits_hot_keys(spark, many_tasks, how):
    id_col = F.col("id")
    join_key = (
        F.when(id_col % 3 == 0, 7).when(id_col % 3 == 1, 8).when(id_col % 5 > 0, id_col)
    )
    skewed_df = spark.range(0, 9000, numPartitions=30).select(join_key.alias("key"))
    lookup_df = spark.range(1, 9000, 2).select(id_col.cast("int").alias("key"), "id")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 3000


def test_small_lookup_is_broadcast(spark):
    plan = get_physical_plan(join_lookup(spark.range(10**12), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_sliced_windows_match_plain_windows_and_split_hot_key(spark, many_tasks):
    key = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 50).alias("key")
    value = F.when(F.col("id") % 3 == 0, F.hash("id")).otherwise(0).alias("value")
    skewed_df = spark.range(0, 6000, numPartitions=12).select(key, value)
    sliced_order = SlicedOrder("key", ["value"])
    sliced_df = sliced_order.cut(skewed_df)
    assert sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0] < 6000 / 6

    window = Window.partitionBy("key").orderBy("value")
    lag_df = sliced_order.with_previous(sliced_df).select(
        "key", "value", "previous.value"
    )
    assert_same_rows(lag_df, skewed_df.select("*", F.lag("value").over(window)))
    row_number_df = sliced_order.with_position(sliced_df).select(
        "key", "value", "position"
    )
    assert_same_rows(row_number_df, skewed_df.select("*", F.row_number().over(window)))


@pytest.mark.parametrize(
    ("block_rows", "shuffled"), [(1, True), (40, False), (10_000, True)]
)
def test_resolve_roots_handles_chains_stars_and_cycles(spark, block_rows, shuffled):
    rng = random.Random(block_rows)
    parents = {"c0": None, "self": "self", "alone": None, "into-ring": "r3"}
    parents |= {f"c{n}": f"c{n - 1}" for n in range(1, 700)}
    parents |= {f"r{n}": f"r{(n + 1) % 64}" for n in range(64)}
    parents |= {f"s{n}": "not a node" for n in range(400)}
    parents |= {f"x{n}": f"x{rng.randrange(210)}" for n in range(200)}
    edges = list(parents.items())
    if shuffled:
        rng.shuffle(edges)
    edges_df = spark.createDataFrame(edges, "node string, parent string").coalesce(1)
    expected = [walk_to_root(node, parents) for node in parents]
    assert_same_rows(resolve_roots(edges_df, block_rows), expected)


@pytest.mark.parametrize("block_rows", [1, 50, 10_000])
def test_connected_components_handles_paths_hubs_and_random_edges(spark, block_rows):
    rng = random.Random(block_rows)
    path = rng.sample(range(1000, 2000), 300)
    edges = [*zip(path, path[1:]), (5000, 5000), (-(2**63), 2**63 - 1)]
    edges += [(node, node + 1) for node in range(6000, 6300)]
    edges += [(9999, leaf) for leaf in range(3000, 3300)] * 2
    edges += [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    rng.shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), block_rows
    )
    actual = dict(result_df.collect())
    expected = find_connected_components(edges)
    assert len(actual) == result_df.count()
    assert all(expected[actual.get(node, node)] == expected[node] for node in expected)
    assert len({actual.get(node, node) for node in expected}) == len(
        set(expected.values())
    )
