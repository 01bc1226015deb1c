"""Find near-duplicate embeddings per label: an inverted multi-index proposes pairs, cosine similarity verifies them.

Each vector is indexed in its nearest cell and, as a query, probes the nearest few. Query and indexed vectors are
compared in tiles of bounded size, each of which emits a count and one link per vector rather than all pairs. Dense
clusters need no internal comparisons: exact duplicates are deduplicated, and vectors within half the threshold angle
of a cluster's centre are all linked to each other by the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    floor,
    lit,
    sha2,
    size,
    struct,
    to_json,
    transform,
    unhex,
)

from careatlas.llm.batches import (
    is_finite_vector,
    list_array_to_matrix,
    configure_executors,
    matrix_to_list_array,
)
from careatlas.llm.fitting import bounded_stratified_sample
from careatlas.llm.multi_index import MultiIndex, l2_normalize
from careatlas.llm.tiles import (
    compare_in_tiles,
    find_local_components,
    merge_tile_components,
)
from careatlas.operators.skew import lookup_join
from careatlas.session import materialized

_SAMPLES_PER_CODEWORD = 16
_CLUSTER_SAMPLE_SIZE = 2048
_MIN_SAMPLED_CLUSTER_SIZE = 8
_NO_CLUSTER = -1
_TILE_COMPONENTS = 1 << 21
_COSINE_BATCH_SIZE = 1 << 19
_TILE_RESULT_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "n_links": pa.int64(), "root": pa.int64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """Index tuning parameters. ``recall`` is the target for pairs at the threshold; closer pairs have higher recall.

    The codebooks are fitted on at most ``sample_rows`` vectors and sized for ``cell_rows`` vectors of the largest label
    per cell. A task receives at most about ``tile_rows`` query vectors and as many indexed vectors, or fewer above 64
    dimensions. Tile size never affects the links, but larger tiles mean each vector is replicated fewer times.
    """

    recall: float = 0.99
    sample_rows: int = 65_536
    cell_rows: int = 16
    tile_rows: int = 32_768


def find_embedding_components(
    embeddings: DataFrame, threshold: float, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Group near-duplicates into connected components, returning ``(vec_id, n_links, component_id, kept)`` per row.

    Two vectors are linked if they share a ``label`` and are found with a cosine similarity of at least ``threshold``.
    ``component_id`` is the minimum id in the component, and that vector is marked ``kept``. A row has no links if its
    id or label is null, or if its ``embedding`` is null, all zeros or contains a null or non-finite value. Shorter
    vectors are zero-padded. Rows with the same id are deduplicated to the minimum ``(label, embedding)`` and share its
    result.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vectors = _get_valid_vectors(embeddings)
    duplicates = _find_exact_duplicates(vectors)
    canonical = _with_canonical_id(vectors, duplicates).filter("vec_id = original")

    assigned = _assign_cells_and_clusters(
        materialized(canonical.select("vec_id", "copies", "vector.*")),
        threshold,
        settings,
    )
    links = materialized(
        _link_within_clusters(assigned).union(
            _link_across_clusters(assigned, threshold, settings)
        )
    )
    link_counts = links.groupBy(col("vec_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked = link_counts.join(
        merge_tile_components(links.selectExpr("vec_id AS left", "root AS right")),
        "node",
    )
    components = materialized(linked.withColumnRenamed("node", "original"))

    rows = _with_canonical_id(embeddings.select(col("vec_id").cast("long")), duplicates)
    return lookup_join(rows, components, ["original"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(least, original) AS component_id",
        "coalesce(least, original) <=> vec_id AS kept",
    )


def estimate_link_recall(
    embeddings: DataFrame, components: DataFrame, threshold: float, every: int = 50
) -> float | None:
    """Estimate the link recall of ``components`` on the vectors whose id is divisible by ``every``.

    The ground truth comes from a tiled brute-force comparison within each label. Returns ``None`` if it has no links.
    """
    vectors = materialized(_get_valid_vectors(embeddings).select("vec_id", "vector.*"))
    is_sampled = col("vec_id") % every == 0
    sizes = {"tested_blocks": count_if(is_sampled), "all_blocks": count("*")}
    blocks = vectors.groupBy("label").agg(
        *(ceil(n / _CLUSTER_SAMPLE_SIZE).alias(name) for name, n in sizes.items())
    )
    with_block_counts = lookup_join(
        vectors, materialized(blocks.filter("tested_blocks > 0")), ["label"]
    )

    def count_links(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, unit_vecs = _extract_ids_and_unit_vectors(queries, candidates)
        n = len(queries)
        return pa.table(
            {
                "n_links": [
                    np.sum(
                        (unit_vecs[:n] @ unit_vecs[n:].T >= threshold)
                        & (ids[:n, None] != ids[n:])
                    )
                ]
            }
        )

    true_counts = compare_in_tiles(
        with_block_counts.filter(is_sampled),
        with_block_counts,
        count_links,
        "n_links long",
        key="vec_id",
        left_blocks=col("tested_blocks"),
        right_blocks=col("all_blocks"),
        group=["label"],
    )
    found_counts = components.filter(is_sampled).distinct()
    n_found, n_true = (
        counts.agg(F.sum("n_links")).first()[0]
        for counts in (found_counts, true_counts)
    )
    return n_found / n_true if n_true else None


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``(vec_id, vector)`` row per id with a valid vector, where ``vector`` is ``(label, embedding)``.

    Only vectors with duplicate ids go through the aggregation.
    """
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding")
    valid_rows = rows.dropna().filter(
        is_finite_vector("embedding") & exists("embedding", lambda x: x != 0)
    )
    vectors = valid_rows.select("vec_id", struct("label", "embedding").alias("vector"))
    duplicate_ids = materialized(
        rows.groupBy("vec_id").count().filter("count > 1").select("vec_id")
    )
    if duplicate_ids.isEmpty():
        return vectors
    unique, duplicated = (
        lookup_join(vectors, duplicate_ids, ["vec_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(duplicated.groupBy("vec_id").agg(F.min("vector")))


def _find_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, original, copies)`` for exact duplicates, with each group's minimum id and size."""
    digests = materialized(
        vectors.select("vec_id", unhex(sha2(to_json("vector"), 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("vec_id").alias("original"), count("*").alias("copies")
    )
    return materialized(
        lookup_join(
            digests, materialized(groups.filter("copies > 1")), ["digest"]
        ).drop("digest")
    )


def _with_canonical_id(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add the canonical id (``original``) and ``copies``. A vector without duplicates gets its own id and 1."""
    joined = lookup_join(df, duplicates, ["vec_id"], "left")
    return joined.withColumn("original", coalesce("original", "vec_id")).fillna(
        {"copies": 1}
    )


def _extract_ids_and_unit_vectors(*tables: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and L2-normalized vectors of a tile's tables, concatenated in order."""
    ids, vectors = pa.concat_tables(
        [table.select(["vec_id", "embedding"]) for table in tables]
    ).columns
    return ids.to_numpy(), l2_normalize(
        list_array_to_matrix(vectors, pc.max(pc.list_value_length(vectors)).as_py())
    )


def _find_dense_cluster_centres(unit_vecs: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily find the centres of dense clusters in a random sample, with ``min_cosine`` as the cluster radius."""
    adjacency = unit_vecs @ unit_vecs.T >= min_cosine
    centres = []
    while (sizes := adjacency.sum(axis=1)).max() >= _MIN_SAMPLED_CLUSTER_SIZE:
        in_cluster = adjacency[sizes.argmax()].copy()
        centres.append(unit_vecs[in_cluster].mean(axis=0))
        adjacency[in_cluster], adjacency[:, in_cluster] = False, False
    return l2_normalize(np.reshape(centres, (-1, unit_vecs.shape[1])))


def _assign_cells_and_clusters(
    vectors: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Add the ``cells`` each vector probes (its own cell first) and its dense cluster id (``crowd``)."""
    spark = vectors.sparkSession
    unassigned = vectors.selectExpr(
        "*", "CAST(NULL AS ARRAY<LONG>) AS cells", "CAST(NULL AS LONG) AS crowd"
    )
    label_stats = vectors.groupBy("label").agg(
        count("*").alias("n"), F.max(size("embedding")).alias("width")
    )
    max_label_size, dim = label_stats.agg(F.max("n"), F.max("width")).first()
    if max_label_size is None:
        return unassigned

    dim += dim % 2
    target_codewords = math.ceil(math.sqrt(max_label_size / settings.cell_rows))
    n_sampled = min(
        settings.sample_rows,
        max(_CLUSTER_SAMPLE_SIZE, _SAMPLES_PER_CODEWORD * target_codewords),
    )
    sample_df = bounded_stratified_sample(
        vectors.select("vec_id", "embedding", lit(0).alias("all")),
        "all",
        "vec_id",
        n_sampled,
    )
    sample = l2_normalize(
        list_array_to_matrix(sample_df.toArrow().sort_by("draw")["embedding"], dim)
    )
    index = MultiIndex.fit(
        sample, min(target_codewords, math.ceil(n_sampled / _SAMPLES_PER_CODEWORD))
    )
    n_probes = index.visits_for_recall(
        np.resize(sample, (_CLUSTER_SAMPLE_SIZE, dim)), threshold, settings.recall
    )
    # The margin stops rounding errors from clustering two vectors whose cosine similarity is below the threshold.
    cluster_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    broadcast_model = spark.sparkContext.broadcast(
        (
            index,
            _find_dense_cluster_centres(sample[:_CLUSTER_SAMPLE_SIZE], cluster_cosine),
        )
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multi_index, centres = broadcast_model.value
        for batch in batches:
            unit_vecs = l2_normalize(list_array_to_matrix(batch["embedding"], dim))
            cluster_ids = np.where(
                unit_vecs @ centres.T >= cluster_cosine,
                np.arange(len(centres)),
                _NO_CLUSTER,
            )
            batch = batch.append_column(
                "cells",
                matrix_to_list_array(multi_index.nearest_cells(unit_vecs, n_probes)),
            )
            yield batch.append_column(
                "crowd", pa.array(cluster_ids.max(axis=1, initial=_NO_CLUSTER))
            )

    configure_executors(spark)
    return materialized(vectors.mapInArrow(assign_batches, unassigned.schema))


def _link_within_clusters(assigned: DataFrame) -> DataFrame:
    """Return ``(vec_id, n_links, root)``, linking each cluster member to all other members with the same label."""
    members = assigned.filter(col("crowd") != _NO_CLUSTER).select(
        "label", "crowd", "vec_id", "copies"
    )
    clusters = members.groupBy("label", "crowd").agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("root")
    )
    joined = lookup_join(members, materialized(clusters), ["label", "crowd"])
    return joined.selectExpr("vec_id", "size - copies AS n_links", "root")


def _link_across_clusters(
    assigned: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return ``(vec_id, n_links, root)`` per tile for links between vectors that do not share a cluster.

    Consecutive cells form a bucket (``district``), so a query vector is shuffled once for all its cells in that bucket.
    """
    dim = assigned.agg(F.max(size("embedding"))).first()[0] or 1
    tile_rows = min(settings.tile_rows, math.ceil(_TILE_COMPONENTS / dim))
    cells_per_bucket = max(1, tile_rows // settings.cell_rows // 2)

    def get_bucket(cell: Column) -> Column:
        return floor(cell / cells_per_bucket)

    nearest_cell = col("cells")[0]
    indexed = assigned.withColumns(
        {"cell": nearest_cell, "district": get_bucket(nearest_cell)}
    ).drop("cells")
    queries = assigned.withColumn(
        "district", explode(array_distinct(transform("cells", get_bucket)))
    )
    queries = queries.withColumn(
        "cells", F.filter("cells", lambda cell: get_bucket(cell) == col("district"))
    )

    def count_blocks(df: DataFrame, prefix: str) -> DataFrame:
        n_blocks = ceil(count("*") / tile_rows).alias(f"{prefix}_blocks")
        return df.groupBy(
            "label", "district", col("crowd").alias(f"{prefix}_crowd")
        ).agg(n_blocks)

    same_cluster = (col("visiting_crowd") == col("resident_crowd")) & (
        col("resident_crowd") != _NO_CLUSTER
    )
    group_pairs = materialized(
        count_blocks(queries, "visiting")
        .join(count_blocks(indexed, "resident"), ["label", "district"])
        .filter(~same_cluster)
    )

    def join_group_pairs(df: DataFrame, prefix: str) -> DataFrame:
        return lookup_join(
            df,
            group_pairs.withColumn("crowd", col(f"{prefix}_crowd")),
            ["label", "district", "crowd"],
        )

    return compare_in_tiles(
        join_group_pairs(queries, "visiting"),
        join_group_pairs(indexed, "resident"),
        lambda query_block, indexed_block: _verify_tile(
            query_block, indexed_block, threshold
        ),
        "vec_id long, n_links long, root long",
        key="vec_id",
        left_blocks=col("visiting_blocks"),
        right_blocks=col("resident_blocks"),
        group=["label", "district", "visiting_crowd", "resident_crowd"],
    )


def _group_rows_by_cell(cells: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(rows[order], starts[1:])))


def _verify_tile(queries: pa.Table, indexed: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs. The query must have the smaller id, so that each pair is counted once."""
    if not len(queries) or not len(indexed):
        return _TILE_RESULT_SCHEMA.empty_table()
    ids, unit_vecs = _extract_ids_and_unit_vectors(queries, indexed)
    copies = np.concatenate(
        [table["copies"].to_numpy() for table in (queries, indexed)]
    )
    probes = queries["cells"].combine_chunks()
    queries_by_cell = _group_rows_by_cell(
        probes.flatten().to_numpy(), probes.value_parent_indices().to_numpy()
    )
    indexed_by_cell = _group_rows_by_cell(
        indexed["cell"].to_numpy(), np.arange(len(queries), len(ids))
    )

    unique_ids, node = np.unique(ids, return_inverse=True)
    n_links = np.zeros(len(unique_ids), np.int64)
    roots = np.arange(len(unique_ids))
    for cell in queries_by_cell.keys() & indexed_by_cell.keys():
        query_rows = queries_by_cell[cell]
        indexed_rows = indexed_by_cell[cell]
        for chunk in np.array_split(
            query_rows, len(query_rows) * len(indexed_rows) // _COSINE_BATCH_SIZE + 1
        ):
            linked = (unit_vecs[chunk] @ unit_vecs[indexed_rows].T >= threshold) & (
                ids[chunk, None] < ids[indexed_rows]
            )
            if linked.any():
                n_links[node[chunk]] += linked @ copies[indexed_rows]
                n_links[node[indexed_rows]] += copies[chunk] @ linked
                src, dst = np.nonzero(linked)
                roots = find_local_components(
                    len(roots), roots[node[chunk[src]]], roots[node[indexed_rows[dst]]]
                )[roots]
    return pa.table(
        [unique_ids, n_links, unique_ids[roots]], schema=_TILE_RESULT_SCHEMA
    ).filter(n_links > 0)
