"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized as a table. A checkpoint would also truncate the lineage, but it retains the
size estimates of the upstream joins, which would compound across iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from careatlas.operators.skew import (
    broadcast_if_small,
    detect_hot_keys,
    is_small,
    salted_join,
)
from careatlas.session import materialized


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return ``(node, target, hops)`` for each node whose chain of links reaches a terminal node.

    ``links`` has one row per ``node``, with its ``target`` and an ``arrived`` flag marking terminal targets.
    Uses pointer jumping, which doubles the path length each iteration. Once an iteration resolves no new
    nodes, only cycles remain.
    """
    paths = materialized(
        links.select("node", "target", "arrived", lit(1).alias("hops"))
    )
    for path_length in (2**n for n in count()):
        next_paths = paths.selectExpr(
            "node AS target",
            "target AS next_target",
            "arrived AS next_arrived",
            "hops AS next_hops",
        )
        extended_paths = salted_join(
            paths.filter("NOT arrived"), next_paths, "target"
        ).selectExpr(
            "node",
            "next_target AS target",
            "next_arrived AS arrived",
            "hops + next_hops AS hops",
        )
        paths = materialized(paths.filter("arrived").union(extended_paths))
        # Any longer chain would contain a node exactly 2 * path_length hops from its terminal node.
        if paths.filter(col("arrived") & (col("hops") == 2 * path_length)).isEmpty():
            return paths.filter("arrived").drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by a ``left``/``right`` edge.

    ``component`` is an arbitrary but deterministic member. Uses randomised contraction (Bögeholz, Brand and
    Todor, *In-database connected component analysis*, ICDE 2020): every node merges into its lowest-hash
    neighbour, which shrinks any graph by a constant factor. Each seed is used for two iterations, so a
    high-degree node takes the lowest hash in its neighbourhood in the first and absorbs all its neighbours
    in the second. Neighbours are only aggregated, never collected.
    """
    edges = materialized(_normalize_edges(edges))
    merge_mappings = []
    for seed in (n // 2 for n in count()):
        merge_mappings.append(materialized(_choose_merge_targets(edges, seed)))
        edges = materialized(
            _normalize_edges(_relabel_nodes(edges, merge_mappings[-1], "left", "right"))
        )
        if edges.isEmpty():
            break

    # Compose the mappings in reverse order so that the largest table is joined only once.
    components = merge_mappings.pop()
    while merge_mappings:
        components = materialized(
            _relabel_nodes(merge_mappings.pop(), components, "component")
        )
    return components.select("node", "component")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: whichever of itself and its neighbours has the lowest hash."""
    symmetric_edges = edges.selectExpr(
        "stack(2, left, right, right, left) AS (node, neighbour)"
    )
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), name) for name in ("node", "neighbour")
    )
    merge_target = when(
        F.min(neighbour_hash) < node_hash,
        F.min(struct(neighbour_hash, "neighbour"))["neighbour"],
    )
    return symmetric_edges.groupBy("node").agg(
        coalesce(merge_target, "node").alias("component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    return ordered.filter("left <> right").distinct()


def _relabel_nodes(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their components, leaving unmapped nodes unchanged."""
    hot_keys = (
        {}
        if is_small(mapping)
        else {column: detect_hot_keys(df, col(column)) for column in columns}
    )
    for column in columns:
        lookup = mapping.select(
            col("node").alias(column), col("component").alias("merged_into")
        )
        joined = salted_join(
            df, broadcast_if_small(lookup), column, "left", hot_keys.get(column, {})
        )
        df = joined.withColumn(column, coalesce("merged_into", column)).drop(
            "merged_into"
        )
    return df
