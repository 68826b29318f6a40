"""Graph algorithms over linked keys or tokens, with an iteration count logarithmic in the graph's depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    struct,
    when,
)

from cardveil.functions.columns import union_all
from cardveil.operators.lookup import lookup_join
from cardveil.settings import fits_broadcast
from cardveil.sources.scratch import stage


def follow_links(edges: DataFrame) -> DataFrame:
    """Follow each ``node`` through its single ``target`` to a terminal value, one with no outgoing edge.

    Returns ``node``, the terminal value as ``end``, and the ``hops`` to it; both are null if the path has a cycle.
    Pointer jumping at least doubles the distance that unresolved nodes cover in each iteration. The unresolved node
    nearest a terminal always resolves in the next iteration, so if none resolves, only cyclic paths remain.
    """
    initial = edges.select(
        "node", "target", lit(1).cast("bigint").alias("hops"), lit(False).alias("done")
    )
    state = stage(initial, "links")
    num_nodes = state.rows
    unresolved = state.df
    resolved_dfs = []
    # All jumps in an iteration reuse the same broadcast table, so several jumps are worthwhile when it fits.
    jumps_per_iteration = 3 if fits_broadcast(edges.sparkSession, num_nodes) else 1
    while True:
        successors = union_all([unresolved, *resolved_dfs]).select(
            col("node").alias("target"), struct("target", "hops", "done").alias("ahead")
        )
        for _ in range(jumps_per_iteration):
            unresolved = lookup_join(
                unresolved, successors, "target", num_nodes
            ).select(
                "node",
                coalesce("ahead.target", "target").alias("target"),
                # Cap the hop count to prevent overflow on cycles; no acyclic path is longer than the node count.
                least(
                    col("hops") + coalesce("ahead.hops", lit(0)), lit(num_nodes)
                ).alias("hops"),
                coalesce("ahead.done", lit(True)).alias("done"),
            )
        state = stage(unresolved, "links", done=count_if("done"))
        resolved_dfs.append(state.df.filter("done"))
        unresolved = state.df.filter("not done")
        if state.metrics["done"] in (0, state.rows):
            resolved = union_all(resolved_dfs).select(
                "node", col("target").alias("end"), "hops"
            )
            return union_all([resolved, unresolved.select("node")])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component as ``root``; roots themselves are omitted.

    ``edges`` has the columns ``high`` and ``low``, with high > low. This is the alternating star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the number of edges never
    grows, and no adjacency list is materialized.
    """
    state = stage(edges.select("high", "low").distinct(), "edges")
    while True:
        star_edges = _small_star(_large_star(state.df, state.rows), state.rows)
        state = stage(star_edges, "edges", moved=count_if("moved"))
        if not state.metrics["moved"]:
            return state.df.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = lookup_join(
        edges.select("high", "low"), _min_neighbours(edges, "low"), "low", num_edges
    )
    return joined.groupBy("high", coalesce("least", "low").alias("low")).agg(
        bool_or(col("least").isNotNull()).alias("moved")
    )


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    needs_update = col("low") != col("least")
    return (
        lookup_join(edges, _min_neighbours(edges, "high"), "high", num_edges)
        .select(
            when(needs_update, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | needs_update).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
