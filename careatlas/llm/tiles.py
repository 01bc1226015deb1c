"""Compare two sets of rows pairwise in tiles of bounded size, and label the connected components of the matches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from careatlas.operators.graphs import connected_components
from careatlas.operators.skew import lookup_join
from careatlas.session import materialized, ship_package


def assign_block(key: str, n_blocks: Column) -> Column:
    """Return a row's block id by hashing its key, so the assignment is deterministic across task retries."""
    return pmod(xxhash64(key), n_blocks)


def all_block_ids(n_blocks: Column) -> Column:
    return sequence(lit(0).cast("long"), n_blocks - 1)


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    key: str,
    left_blocks: Column,
    right_blocks: Column,
    group: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare`` to tiles so that each left-right pair of rows in a ``group`` appears in exactly one call.

    Both sides are hash-partitioned into blocks by ``key``. Each call receives one block from each side, either of
    which may be empty.
    """

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: Column,
        other_block_col: str,
        n_other_blocks: Column,
    ):
        # Alias every column to avoid ambiguous references, since both sides may come from the same DataFrame.
        aliased = df.select(*(col(name).alias(name) for name in df.columns))
        with_block = aliased.withColumn(block_col, assign_block(key, n_blocks))
        replicated = with_block.withColumn(
            other_block_col, explode(all_block_ids(n_other_blocks))
        )
        return replicated.groupBy(*group, "left_block", "right_block")

    ship_package(left.sparkSession)
    left_grouped = group_by_tile(
        left, "left_block", left_blocks, "right_block", right_blocks
    )
    right_grouped = group_by_tile(
        right, "right_block", right_blocks, "left_block", left_blocks
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(compare, schema)


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of each node in a forest given as a parent array, where each root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in a tile with the minimum node of its connected component, given edges ``left`` to ``right``.

    Emitting one label per node instead of every edge keeps a tile's output as small as its input.
    """
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots = find_roots(roots)
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def merge_tile_components(edges: DataFrame) -> DataFrame:
    """Merge per-tile components and return ``(node, least)``, where ``least`` is the minimum node in the component.

    ``edges`` must be materialised. For each tile, it maps every connected node (``left``) to the minimum node of its
    local component (``right``), including a self-loop for that minimum. Most nodes have the same root in all their
    tiles, so the global connected components search only has to resolve conflicting roots.
    """
    node_roots = materialized(edges.groupBy("left").agg(F.min("right").alias("root")))
    components = connected_components(
        lookup_join(edges, node_roots, ["left"]).selectExpr("root AS left", "right")
    )
    min_nodes = materialized(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    merged_roots = materialized(
        lookup_join(components, min_nodes, ["component"]).selectExpr(
            "node AS root", "least"
        )
    )
    return lookup_join(node_roots, merged_roots, ["root"], "left").selectExpr(
        "left AS node", "coalesce(least, root) AS least"
    )
