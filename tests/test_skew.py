"""Tests that skew-aware operators match their reference implementations and spread hot keys across partitions."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from cardveil.operators import ordered
from cardveil.operators.graph import connected_components, follow_links
from cardveil.operators.lookup import lookup_join
from cardveil.settings import fits_broadcast
from tests.support import get_query_plan, rows, session_settings, table

NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def skewed(spark, row_count: int):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = expr("case id % 3 when 0 then 7 when 1 then null else id % 100 end")
    return spark.range(row_count, numPartitions=24).withColumn("key", key)


def max_partition_size(df) -> int:
    row_hashes_df = df.select(
        spark_partition_id().alias("task"), xxhash64("*").alias("digest")
    )
    return max(
        size
        for _, size, _ in rows(
            row_hashes_df.groupBy("task").agg(count("*"), F.max("digest"))
        )
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, either_size, how):
    facts_df = skewed(spark, 600)
    lookup_df = table(
        spark, "key bigint, name string", (7, "a"), (7, "b"), (2, "c"), (None, "d")
    )
    result_df = lookup_join(facts_df, lookup_df, "key", 4, how)
    expected_df = facts_df.join(lookup_df, "key", how)
    assert rows(result_df, *expected_df.columns) == rows(expected_df)


def test_large_lookup_join_avoids_broadcast_and_spreads_hot_keys(spark, as_if_large):
    facts_df = skewed(spark, 1200)
    lookup_df = spark.range(100).selectExpr("id as key", "string(id) as name")
    with session_settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(facts_df, lookup_df, "key", 100)
        assert "BroadcastHashJoin [key" not in get_query_plan(joined_df)
        assert (
            max_partition_size(joined_df) < 200
            and max_partition_size(facts_df.join(lookup_df, "key", "left")) >= 400
        )


@pytest.mark.parametrize(
    ("master", "own_heap", "executor_heap", "limit"),
    [
        ("local[8]", "4g", "1g", 1_000_000),
        ("yarn", "64g", "512m", 125_000),
        ("yarn", "64g", "64G", 2_000_000),
    ],
)
def test_broadcast_limit_scales_with_smallest_heap(
    master, own_heap, executor_heap, limit
):
    memory_conf = {
        "spark.driver.memory": own_heap,
        "spark.executor.memory": executor_heap,
    }
    session = SimpleNamespace(
        conf=memory_conf, sparkContext=SimpleNamespace(master=master)
    )
    assert fits_broadcast(session, limit) and not fits_broadcast(session, limit + 1)


@pytest.mark.parametrize("by", [["key"], []])
def test_window_measures_match_native_window_functions(spark, either_size, by):
    df = skewed(spark, 900).withColumns(
        {
            "value": expr("nullif(id * 37 % 11, 3) - 5"),
            "time": expr("nullif(id * 53 % 17, 0)"),
        }
    )
    window_spec = Window.partitionBy(*by).orderBy("time", "id")
    expected_df = df.select(
        "*",
        *[agg_fn("value").over(window_spec) for agg_fn in (F.sum, F.max, F.min)],
        *[
            offset_fn(struct("id", "value")).over(window_spec)
            for offset_fn in (lag, lead)
        ],
        F.sum("value").over(Window.partitionBy(*by)),
    )
    result_df = ordered.with_window_measures(
        df,
        by,
        ["time", "id"],
        so_far=ordered.running_sum("value"),
        greatest=ordered.running_max("value"),
        least=ordered.running_min("value"),
        before=ordered.lag_row("id", "value"),
        after=ordered.lead_row("id", "value"),
        in_all=ordered.group_sum("value"),
    )
    assert rows(result_df) == rows(expected_df)


def test_window_measures_split_hot_group_with_tied_sort_keys(spark, as_if_large):
    with session_settings(spark, NO_COALESCE_CONF):
        df = skewed(spark, 1200).select("key", lit(0).alias("time"))
        numbered_df = ordered.with_window_measures(
            df, ["key"], ["time"], place=ordered.running_sum(lit(1))
        )
        assert max_partition_size(numbered_df) < 200
        assert rows(numbered_df.filter("key is null"), "place") == [
            (row_number,) for row_number in range(1, 401)
        ]


def test_follow_links_matches_sequential_traversal(spark, either_size):
    rng = random.Random(1)
    links = {node: rng.choice([0, rng.randrange(130)]) for node in range(1, 120)}
    links |= {node: node + 1 for node in range(1000, 1300)} | {
        2000: 2001,
        2001: 2002,
        2002: 2001,
        2003: 2003,
    }

    def find_terminal_node(node: int) -> tuple:
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    result_df = follow_links(table(spark, "node int, target int", *links.items()))
    assert rows(result_df) == [
        (node, *find_terminal_node(node)) for node in sorted(links)
    ]


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1200), 200)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(400, 499))]
    edges += [tuple(rng.sample(range(150), 2)) for _ in range(90)] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)

    result_df = connected_components(
        table(spark, "high int, low int", *[(max(edge), min(edge)) for edge in edges])
    )
    assert rows(result_df) == sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
