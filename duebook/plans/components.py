"""Compute connected components by alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The iteration count grows logarithmically with path length, and the edge count never increases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize


def find_linked_groups(nodes: DataFrame, link_columns: Sequence[str]) -> DataFrame:
    """Group the ``node`` values that match on ``link_columns``, directly or transitively.

    Returns ``node`` and ``root`` (the minimum node in its component) for every non-root node. Nodes
    that share a key are linked to their minimum node rather than pairwise, so a hot key shared by
    millions of nodes produces only one edge per node.
    """
    roots_by_key = (
        nodes.groupBy(*link_columns)
        .agg(F.min("node").alias("root"), F.max("node").alias("highest"))
        .where("root < highest")
    )
    edges = (
        lookup_join(nodes, roots_by_key, link_columns, "inner")
        .where("node > root")
        .select("node", "root")
    )
    return find_connected_components(edges)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum. Input edges must have ``node > root``."""
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _with_lowest_root(edges: DataFrame, join_key: str, how: str) -> DataFrame:
    min_roots = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(edges, min_roots, [join_key], how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with the minimum node that the root points to, if any."""
    return _with_lowest_root(edges, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum root and link its other roots to that minimum."""
    return (
        _with_lowest_root(edges, "node", "inner")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "end")
    unconverged_flags = endpoints.groupBy("end").agg(
        expr("bool_or(role = 'node') AND count(*) > 1 AS tangled")
    )
    return unconverged_flags.where("tangled").isEmpty()
