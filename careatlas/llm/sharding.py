"""Balance shards by byte size using Karmarkar-Karp differencing, keeping identical texts in the same shard.

See Karmarkar and Karp, *The differencing method of set partitioning*, 1982. The algorithm is sequential, so it is
applied hierarchically. Each block of groups is partitioned into bundles, which become the indivisible items of the
next level. One block per level is deferred to the final level, where its small items (fillers) offset the imbalance
left by the large bundles.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from careatlas.llm.tiles import assign_block, find_roots
from careatlas.operators.ordering import preceding_rows_window
from careatlas.operators.skew import lookup_join
from careatlas.session import materialized, ship_package

_MIN_ITEMS_PER_BUNDLE = 4


def partition_by_differencing(sizes: Sequence[int], n_parts: int) -> np.ndarray:
    """Return the part index of each item, where part 0 has the largest total size.

    Each item starts as its own partial partition. The two partitions with the largest spread between their largest and
    smallest part are merged, pairing the largest part of one with the smallest of the other, until only one remains.
    """
    parents = list(range(len(sizes)))
    # A partial partition lists its non-empty parts as (total size, representative item), largest first.
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie_breaker, first = heapq.heappop(heap)
        _, _, second = heap[0]
        # The largest parts of each side pair with empty parts of the other, so they carry over unmerged.
        n_first_unmerged = n_parts - len(second)
        n_second_unmerged = n_parts - len(first)
        parts = first[:n_first_unmerged] + second[:n_second_unmerged]
        for (total, item), (other_total, other_item) in zip(
            first[n_first_unmerged:], reversed(second[n_second_unmerged:])
        ):
            parents[other_item] = item
            parts.append((total + other_total, item))
        parts.sort(reverse=True)
        min_total = parts[-1][0] if len(parts) == n_parts else 0
        heapq.heapreplace(heap, (min_total - parts[0][0], tie_breaker, parts))

    part_by_root = np.zeros(len(sizes), np.int32)
    for _, _, parts in heap:
        part_by_root[[item for _, item in parts]] = range(len(parts))
    return part_by_root[find_roots(np.array(parents, np.intp))]


def assign_shards(
    documents: DataFrame, n_shards: int, block_items: int = 8192
) -> DataFrame:
    """Assign each row to a shard and return ``(doc_id, size, text_crc32, shard, slot)``.

    ``size`` is the UTF-8 byte length of ``text`` plus one for a separator, and ``text_crc32`` is a checksum that lets
    readers verify the text. Null text is treated as empty. Identical texts share a shard, so a group larger than the
    average shard size gets its own shard and the remaining shards are balanced. ``slot`` numbers each shard's rows
    from 0 in a deterministic pseudorandom order. Duplicate rows and rows with a null id each get their own slot. Each
    task processes about ``block_items`` groups at a time.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(documents.sparkSession)
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    metadata_cols = (length(text_bytes).cast("long") + 1).alias("size"), crc32(
        text_bytes
    ).alias("text_crc32")
    rows = materialized(
        documents.select(
            "doc_id", *metadata_cols, unhex(sha2(text_bytes, 256)).alias("item")
        )
    )

    groups = materialized(rows.groupBy("item").agg(F.sum("size").alias("size")))
    shards = _assign_items_to_shards(
        groups, n_shards, max(block_items, _MIN_ITEMS_PER_BUNDLE * n_shards), fillers=[]
    )
    sharded = materialized(lookup_join(rows, shards, ["item"]).drop("item"))
    return _with_slots(
        sharded, math.ceil(sharded.count() / n_shards / block_items) or 1
    )


def _assign_items_to_shards(
    items: DataFrame, n_shards: int, block_items: int, fillers: list[DataFrame]
) -> DataFrame:
    """Return ``(item, shard)`` for ``items`` and for the ``fillers`` deferred by earlier levels of the recursion."""
    n_blocks = math.ceil(items.count() / block_items)
    if n_blocks <= 1:
        last_block = reduce(DataFrame.union, fillers, items).withColumn(
            "block", lit(0).cast("long")
        )
        return materialized(
            _partition_blocks(last_block, n_shards).select(
                "item", col("part").alias("shard")
            )
        )

    with_block = items.withColumn("block", assign_block("item", lit(n_blocks)))
    bundle_id = (
        concat_ws("/", lit(len(fillers)), "block", "part")
        .cast("binary")
        .alias("bundle")
    )
    bundled = materialized(
        _partition_blocks(with_block.filter("block > 0"), n_shards).select(
            "item", "size", bundle_id
        )
    )
    bundles = materialized(
        bundled.groupBy(col("bundle").alias("item")).agg(F.sum("size").alias("size"))
    )
    next_level = _assign_items_to_shards(
        bundles,
        n_shards,
        block_items,
        [*fillers, with_block.filter("block = 0").drop("block")],
    )
    item_shards = lookup_join(
        bundled, next_level.withColumnRenamed("item", "bundle"), ["bundle"]
    )
    return materialized(item_shards.select("item", "shard").union(next_level))


def _partition_blocks(items: DataFrame, n_parts: int) -> DataFrame:
    def partition_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        return block.append_column(
            "part",
            pa.array(partition_by_differencing(block["size"].to_pylist(), n_parts)),
        )

    return items.groupBy("block").applyInArrow(
        partition_block, "item binary, size long, block long, part int"
    )


def _with_slots(sharded: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``slot`` by numbering rows within small blocks, so the per-shard window only handles one count per block."""
    with_block = sharded.withColumn(
        "block", pmod(xxhash64("doc_id", "text_crc32"), lit(n_blocks))
    )
    n_preceding = coalesce(
        F.sum("count").over(preceding_rows_window(["shard"], ["block"])), lit(0)
    )
    block_offsets = (
        with_block.groupBy("shard", "block")
        .count()
        .select("shard", "block", n_preceding.alias("first_slot"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "block").orderBy(F.hash("doc_id"), *sharded.columns)
    )
    numbered = with_block.withColumn("place", row_number - 1).join(
        block_offsets, ["shard", "block"]
    )
    return numbered.select(
        *sharded.columns, (col("first_slot") + col("place")).alias("slot")
    )
