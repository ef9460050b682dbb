"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patentloom.operators.relational.joins import HotKeys, skew_join
from patentloom.runtime.scratch import IterationState, materialize, materialize_step
from patentloom.runtime.sizes import materialize_for_size_stats


def star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Build ``a, b`` edges linking each member to the minimum node in its group.

    This gives the same connectivity as generating all pairs.
    """
    centres = (
        members.groupBy(group_col)
        .agg(F.min(node_col).alias("a"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    edges = skew_join(
        members.select(group_col, F.col(node_col).alias("b")),
        centres.drop("size"),
        group_col,
    )
    return edges.select("a", "b")


def connected_components(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, the minimum key reachable through ``a, b`` edges.

    In each iteration, every node points to the node with the lowest hash among itself and its
    neighbours, then merges into that node's own target. This removes a constant fraction of the
    nodes, so paths of any length converge in O(log n) iterations over a shrinking edge set.
    """
    mappings = []
    edge_state = IterationState(_simplify_edges(edges))
    while not edge_state.table.isEmpty():
        # Use each seed twice: a high-degree node first merges into its lowest-hash neighbour, then
        # all its other neighbours merge into the result.
        mappings.append(materialize_step(_merges, edge_state.table, len(mappings) // 2))
        edge_state.advance(_relabel_edges, mappings[-1])
    if not mappings:
        return nodes.withColumn("component", F.col(key))

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = _compose_mappings(mapping, roots)
    roots = materialize(roots)
    component_ids = roots.groupBy("target").agg(F.min("node").alias("component"))
    labels = skew_join(roots, component_ids, "target").select(
        F.col("node").alias(key), "component"
    )
    return nodes.join(labels, key, "left").withColumn(
        "component", F.coalesce("component", key)
    )


def with_group_size(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add each group's row count, avoiding a window that would put a whole group in one partition."""
    sizes = materialize_for_size_stats(
        df.groupBy(group_col).agg(F.count("*").alias(output_col))
    )
    return skew_join(df, sizes, group_col).select(*df.columns, output_col)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    ordered_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_edges.filter(F.col("a") != F.col("b")).distinct()


def _merges(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(hash_node("a"), hash_node("b")).alias("lower"),
    )
    targets = materialize_for_size_stats(
        endpoints.groupBy("node").agg(F.min("lower")["node"].alias("target"))
    )
    return _compose_mappings(targets, targets)


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``target`` after applying ``first`` and then ``second``."""
    joined_df = skew_join(first, second.toDF("target", "onward"), "target", "left")
    return joined_df.select("node", F.coalesce("onward", "target").alias("target"))


def _relabel_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    relabelled_df = edges
    for endpoint in ("a", "b"):
        joined_df = skew_join(
            relabelled_df,
            merge.toDF(endpoint, "target"),
            endpoint,
            hot=HotKeys(edges, endpoint),
        )
        relabelled_df = joined_df.withColumn(endpoint, F.col("target")).drop("target")
    return _simplify_edges(relabelled_df)
