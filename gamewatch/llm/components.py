"""Distributed connected components for graphs too large for a single machine.

Applies the large-star and small-star operations of Kiveris et al. (2014) until every component is
a star rooted at its smallest node. This converges in O(log^2 n) iterations at most, and in one or
two if tasks have already reduced their edges to stars with ``local_star_edges``.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamewatch.operators.joins import salted_join
from gamewatch.sources.scratch import materialize, materialized

# Each edge points from a node (id) to a smaller node (root).
EDGE_SCHEMA = "id long, root long"


def local_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce node pairs in memory to an edge from each non-root node to its component's minimum."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    left, right = node_indices.reshape(2, -1)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        needs_merge = roots[left] != roots[right]
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
    is_leaf = nodes[roots] != nodes
    return nodes[is_leaf], nodes[roots[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to ``root``, the smallest node in its component.

    Each iteration is materialized, so losing an executor recomputes only part of one iteration.
    """
    is_large_star_step = False
    while True:
        edges = materialize(edges.select("id", "root").distinct())
        nodes = materialize(_neighbourhood_stats(edges))
        num_internal, num_multi_parent = nodes.agg(
            F.count_if((F.col("smaller") > 0) & (F.col("larger") > 0)),
            F.count_if(F.col("smaller") > 1),
        ).first()
        if not num_internal and not num_multi_parent:
            return edges
        is_large_star_step = bool(num_internal) and not (
            is_large_star_step and num_multi_parent
        )
        edges = (
            _large_star(edges, nodes)
            if is_large_star_step
            else _small_star(edges, nodes)
        )


@materialized
def leaders(components: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each connected node's ``id`` to a ``leader``, the minimum ``first`` in its component."""
    roots = components.select(F.col("root").alias("id"), "root").distinct()
    members = materialize(
        components.union(roots).join(nodes.select("id", "first"), "id")
    )
    stats = members.groupBy("root").agg(
        F.min("first").alias("leader"), F.count("*").alias("size")
    )
    return salted_join(members, stats, ["root"], row_count="size").select(
        "id", "leader"
    )


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Count each node's smaller and larger neighbours and find its neighbourhood minimum."""
    endpoints = edges.select(F.explode(F.array("id", "root")).alias("node"), "root")
    return endpoints.groupBy("node").agg(
        F.min("root").alias("least"),
        F.count_if(F.col("root") < F.col("node")).alias("smaller"),
        F.count_if(F.col("root") == F.col("node")).alias("larger"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    roots = nodes.select(F.col("node").alias("root"), "least", "larger")
    joined = salted_join(edges, roots, ["root"], row_count="larger")
    return joined.select("id", F.col("least").alias("root"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node in its neighbourhood."""
    leaves = nodes.select(F.col("node").alias("id"), "least", "smaller")
    joined = salted_join(edges, leaves, ["id"], row_count="smaller")
    source_id = F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(
        F.col("root")
    )
    return joined.select(source_id.alias("id"), F.col("least").alias("root"))
