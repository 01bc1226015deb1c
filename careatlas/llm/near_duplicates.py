"""Near-duplicate document clustering: BagMinHash LSH finds candidates, weighted Jaccard similarity verifies them.

The algorithm avoids enumerating all candidate pairs in an LSH bucket:

1. Texts with identical shingles are deduplicated to one representative.
2. Each bucket uses its most central member as a pivot. Buckets with the same pivot are merged into one cell, so a text
   is shuffled to a few cells instead of one bucket per band.
3. Each cell is verified in blocks of bounded size. Every block includes the pivot and emits one edge per member.
4. Members connected to the pivot are already in the same class and need no further comparison with each other, so the
   cost of a large group of near duplicates is linear in its size.
5. Members with too many shingles unique to their class cannot match another class and are pruned, which handles the
   many texts that share a template. Only the remaining members are compared with the rest of their cell, in tiles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from careatlas.llm.bag_minhash import ShingleBags
from careatlas.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_text_slices,
    sanitize_text,
    matrix_to_list_array,
)
from careatlas.llm.tiles import (
    assign_block,
    compare_in_tiles,
    all_block_ids,
    find_local_components,
    merge_tile_components,
)
from careatlas.operators.skew import (
    broadcast_if_small,
    repartition_small_scan,
    lookup_join,
)
from careatlas.session import materialized

# Minimum weight of a text, in shingles. This bounds the number of texts per block.
_MIN_WEIGHT = 512


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity and LSH settings for near-duplicate detection. ``block_shingles`` does not affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    band_width: int = 5
    min_shared_bands: int = 3
    block_shingles: int = 300_000

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that LSH misses a pair with this similarity (by default, 1 in 38,000 at 0.8)."""
        p_match = similarity**self.band_width
        n_bands = self.n_bands
        return sum(
            math.comb(n_bands, n) * p_match**n * (1 - p_match) ** (n_bands - n)
            for n in range(self.min_shared_bands)
        )


def find_near_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, class_id, kept, n_rows)`` for each document id.

    Two texts are connected if the weighted Jaccard similarity of their shingle counts meets the threshold. ``class_id``
    is the minimum id in the connected component, and that document is marked ``kept``. Null, empty and blank texts are
    duplicates of each other. The ``n_rows`` rows that share an id count as one document and take their minimum class
    id. Rows with a null id are never matched and are counted in a single kept row with a null class.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    with_sketch = repartition_small_scan(texts).withColumn(
        "sketch", _compute_minhash_sketch(settings)
    )
    sketches = materialized(with_sketch.select("doc_id", "sketch.*"))
    sketch_aggs = [first(name).alias(name) for name in ("weight", "buckets")]
    by_digest = sketches.dropna(subset="doc_id").groupBy("digest")
    bags = materialized(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *sketch_aggs
        )
    )

    cells = _assign_cells(_find_lsh_candidates(bags, settings), settings)
    members = texts.join(broadcast_if_small(cells), "doc_id").withColumn(
        "text", sanitize_text("text")
    )
    components = merge_tile_components(
        _verify_candidate_links(members, settings)
    ).withColumnRenamed("node", "doc_id")

    duplicates = bags.join(components, "doc_id", "left").filter(
        "copies > 1 OR least < doc_id"
    )
    classes = materialized(
        duplicates.select("digest", coalesce("least", "doc_id").alias("class_id"))
    )
    class_id = F.min(when(col("doc_id").isNotNull(), coalesce("class_id", "doc_id")))
    with_class = lookup_join(
        sketches.select("doc_id", "digest"), classes, ["digest"], "left"
    )
    return with_class.groupBy("doc_id").agg(
        class_id.alias("class_id"),
        class_id.eqNullSafe(col("doc_id")).alias("kept"),
        count("*").alias("n_rows"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the first row of each near-duplicate class, ordered by id and then text. All null-id rows are kept."""
    classes = find_near_duplicate_classes(documents, settings)
    affected_ids = materialized(
        classes.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    unaffected = documents.join(
        broadcast_if_small(affected_ids),
        documents["doc_id"] == affected_ids["doc_id"],
        "left_anti",
    )
    repeated_ids = affected_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected

    duplicates = documents.join(
        broadcast_if_small(repeated_ids),
        documents["doc_id"] == repeated_ids["doc_id"],
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy("row.text", col("row").cast("string"))
    )
    deduplicated = (
        duplicates.select(struct("*").alias("row"))
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return unaffected.union(deduplicated.select("row.*"))


def _compute_minhash_sketch(settings: NearDuplicateSettings) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        bags = ShingleBags.of(texts, settings.shingle_words)
        buckets = matrix_to_list_array(
            bags.band_keys(settings.n_bands, settings.band_width)
        )
        columns = [
            pa.array(bags.digests()),
            np.maximum(bags.sizes, _MIN_WEIGHT),
            buckets,
        ]
        return pa.StructArray.from_arrays(columns, ["digest", "weight", "buckets"])

    return map_text_slices(
        compute_sketches, "digest binary, weight long, buckets array<long>"
    )


def _find_lsh_candidates(bags: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return ``(doc_id, weight, centrality, bucket)`` for texts that collide in at least ``min_shared_bands`` buckets.

    This filters out texts that only quote a common passage, which share one or two buckets with many other texts.
    """
    entries = bags.select("doc_id", "weight", explode("buckets").alias("bucket"))
    shared_buckets = materialized(entries.groupBy("bucket").count().filter("count > 1"))
    by_doc = lookup_join(entries, shared_buckets, ["bucket"]).groupBy("doc_id")
    doc_stats = by_doc.agg(
        F.max("weight").alias("weight"),
        F.sum("count").alias("centrality"),
        collect_list("bucket").alias("buckets"),
    )
    candidates = materialized(
        doc_stats.filter(F.size("buckets") >= settings.min_shared_bands)
    )
    return candidates.withColumn("bucket", explode("buckets")).drop("buckets")


def _count_blocks(settings: NearDuplicateSettings) -> Column:
    return least(count("*"), ceil(F.sum("weight") / settings.block_shingles))


def _assign_cells(candidates: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Return cell assignments as ``(pivot, doc_id, weight, n_blocks)``. Any two texts in a bucket share a pivot."""
    pivot = max_by("doc_id", struct("centrality", "doc_id")).alias("pivot")
    pivots = materialized(
        candidates.groupBy("bucket")
        .agg(pivot, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    members = materialized(
        lookup_join(candidates, pivots, ["bucket"])
        .select("pivot", "doc_id", "weight")
        .distinct()
    )
    split_cells = materialized(
        members.groupBy("pivot")
        .agg(_count_blocks(settings).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    return materialized(
        lookup_join(members, split_cells, ["pivot"], "left").fillna({"n_blocks": 1})
    )


def _find_component_roots(
    members: pa.Table, settings: NearDuplicateSettings
) -> np.ndarray:
    """Return the minimum id in each member's local connected component. ``members`` must be sorted by id."""
    similarities = ShingleBags.of(
        members["text"].combine_chunks(), settings.shingle_words
    ).similarities()
    edges = np.nonzero(np.triu(similarities >= settings.threshold, 1))
    return members["doc_id"].to_numpy()[find_local_components(len(members), *edges)]


def _verify_candidate_links(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``(left, right)`` edges with the same connected components as the similar pairs of all cells."""

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        roots = _find_component_roots(block, settings)
        pivot_root = roots[pc.index(block["doc_id"], block["pivot"][0]).as_py()]
        is_split = block["n_blocks"][0].as_py() > 1
        return pa.table(
            {
                **{
                    name: block[name]
                    for name in ("pivot", "n_blocks", "doc_id", "weight")
                },
                "root": roots,
                "loose": (roots != pivot_root) & is_split,
                "text": (
                    block["text"]
                    if is_split
                    else pa.nulls(len(block), block["text"].type)
                ),
            }
        )

    def verify_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        tile = pa.concat_tables(
            [side.select(["doc_id", "text"]) for side in (left, right)]
        ).sort_by("doc_id")
        return pa.table(
            {"left": tile["doc_id"], "right": _find_component_roots(tile, settings)}
        )

    is_pivot = col("doc_id") == col("pivot")
    n_blocks = col("n_blocks")
    block_ids = when(is_pivot, all_block_ids(n_blocks)).otherwise(
        array(assign_block("doc_id", n_blocks))
    )
    by_block = members.withColumn("block", explode(block_ids)).groupBy("pivot", "block")
    schema = "pivot long, n_blocks long, doc_id long, weight long, root long, loose boolean, text string"
    verified = materialized(by_block.applyInArrow(verify_block, schema))
    edges = verified.selectExpr("doc_id AS left", "root AS right")

    if verified.filter("loose").isEmpty():
        return edges
    candidates = _filter_linkable_members(verified, settings)
    unresolved_cells = (
        candidates.filter("loose")
        .groupBy("pivot")
        .agg(_count_blocks(settings).alias("n_loose_blocks"))
    )
    block_counts = (
        candidates.groupBy("pivot")
        .agg(_count_blocks(settings).alias("n_blocks"))
        .join(unresolved_cells, "pivot")
    )
    remaining = lookup_join(candidates, materialized(block_counts), ["pivot"])
    cross_block_edges = compare_in_tiles(
        remaining.filter("loose"),
        remaining,
        verify_tile,
        "left long, right long",
        key="doc_id",
        left_blocks=col("n_loose_blocks"),
        right_blocks=n_blocks,
        group=["pivot"],
    )
    return edges.union(materialized(cross_block_edges))


def _filter_linkable_members(
    verified: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members of multi-block cells that could still meet the threshold with a text in another class.

    Pruning uses an upper bound on Jaccard similarity. The intersection is at most a text's ``shared`` shingles, those
    that also occur in a text not yet known to be connected to it. The other text is at least as large as the
    intersection, and at least as large as the smallest candidate in the cell.
    """

    def compute_shingle_sets(texts: pa.Array) -> pa.ListArray:
        bags = ShingleBags.of(texts, settings.shingle_words)
        return to_list_array(
            bags.as_sets().view(np.int64), lengths_to_offsets(bags.sizes)
        )

    # Texts with the same minimum root are known to share a class. Only members of multi-block cells retain their text.
    per_doc = verified.groupBy("doc_id").agg(
        F.min("root").alias("family"), collect_set("text").alias("texts")
    )
    texts = per_doc.withColumn("text", explode("texts"))
    sets = materialized(
        texts.select(
            "doc_id",
            "family",
            map_text_slices(compute_shingle_sets, "array<long>").alias("shingles"),
        )
    )
    shingles = (
        sets.withColumn("size", F.size("shingles"))
        .withColumn("shingle", explode("shingles"))
        .drop("shingles")
    )
    common = (
        shingles.groupBy("shingle")
        .agg((F.min("family") < F.max("family")).alias("is_common"))
        .filter("is_common")
    )
    overlaps = lookup_join(shingles, materialized(common), ["shingle"]).groupBy(
        "doc_id"
    )
    bounds = overlaps.agg(F.min("size").alias("size"), count("*").alias("shared"))

    size, shared = col("size"), col("shared")
    members = verified.filter("n_blocks > 1 AND doc_id <> pivot").drop("n_blocks")
    candidates = materialized(
        members.join(bounds.filter(shared / size >= settings.threshold), "doc_id")
    )
    min_sizes = materialized(
        candidates.groupBy("pivot").agg(F.min("size").alias("smallest"))
    )
    min_union_size = size + greatest(col("smallest") - shared, lit(0))
    return lookup_join(candidates, min_sizes, ["pivot"]).filter(
        shared / min_union_size >= settings.threshold
    )
