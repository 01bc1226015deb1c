"""Exact top-k inner product search over integer vectors using the no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, *Optimal aggregation algorithms for middleware*, 2003. Each block of candidates is sorted by
every dimension. Query weights can be positive or negative, so the sorted lists are scanned from both ends inwards,
and a single pass serves a whole batch of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, floor, lit, row_number, transform

from careatlas.llm.batches import is_finite_vector, list_array_to_matrix
from careatlas.llm.tiles import compare_in_tiles

_QUERY_BATCH_SIZE = 64
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)``, quantizing each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite_vector("embedding")).select(
        "vec_id", vector.alias("vector")
    )


class SortedLists:
    """Per-dimension index of candidate values in ascending order, with the candidate index of each value."""

    def __init__(self, candidates: np.ndarray) -> None:
        self.owners = np.argsort(candidates, axis=0)
        self.values = np.take_along_axis(candidates, self.owners, axis=0)

    def best(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` candidate indices (unordered) and scan depth. Ties go to the lower index."""
        n, n_dims = self.values.shape
        top_indices = np.zeros((len(queries), k), np.intp)
        depths = np.zeros(len(queries), np.intp)
        seen_values = np.zeros_like(self.values)
        unseen_mask = np.ones_like(self.values)
        pending_queries = np.arange(len(queries))
        active_candidates = np.arange(n)
        depth = 0
        while len(pending_queries):
            start = depth
            depth = depth + math.ceil((n - 2 * depth) / 4)
            for scan_range in (slice(start, depth), slice(n - depth, n - start)):
                indices = self.owners[scan_range], np.arange(n_dims)
                seen_values[indices], unseen_mask[indices] = self.values[scan_range], 0

            # Break ties by scaling scores by n and subtracting the candidate index.
            weights = queries[pending_queries] * n
            partial_scores = (
                weights @ seen_values[active_candidates].T - active_candidates
            )
            # An unseen value is bounded by the last values scanned from the two ends of its list.
            bounds = weights * self.values[depth - 1], weights * self.values[n - depth]
            missing = unseen_mask[active_candidates].T
            lower = partial_scores + np.minimum(*bounds) @ missing
            upper = partial_scores + np.maximum(*bounds) @ missing

            qualifies = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
            resolved = qualifies.sum(axis=1) == k
            top_indices[pending_queries[resolved]] = active_candidates[
                np.nonzero(qualifies[resolved])[1].reshape(-1, k)
            ]
            depths[pending_queries] = depth
            pending_queries = pending_queries[~resolved]
            active_candidates = active_candidates[qualifies[~resolved].any(axis=0)]
        return top_indices, depths


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = 4096,
    candidate_block_size: int = 4096,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go to the
    smaller id. Rows with a null id, vector or component are dropped, duplicate ids keep their lexicographically
    smallest vector, and shorter vectors are zero-padded. Scores are exact; overflowing 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        typed_df = df.select(
            col("vec_id").cast("long"), col("vector").cast("array<long>")
        )
        return typed_df.filter(col("vec_id").isNotNull() & is_finite_vector("vector"))

    queries = select_valid_vectors(queries)
    candidates = select_valid_vectors(candidates)
    matches = compare_in_tiles(
        queries,
        candidates,
        # Fetch one extra match, because self-matches are filtered out below.
        lambda query_block, candidate_block: _compute_tile_top_k(
            query_block, candidate_block, k + 1
        ),
        "query_id long, vec_id long, score long",
        key="vec_id",
        left_blocks=lit(math.ceil(queries.count() / query_block_size) or 1),
        right_blocks=lit(math.ceil(candidates.count() / candidate_block_size) or 1),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = matches.filter("query_id <> vec_id").select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


def _deduplicate_by_id(block: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids in ascending order and the lexicographically smallest vector for each."""
    ids = block["vec_id"].to_numpy()
    vectors = list_array_to_matrix(block["vector"], n_dims)
    order = (
        np.lexsort(vectors.T[::-1])
        if len(np.unique(ids)) < len(ids)
        else np.arange(len(ids))
    )
    unique_ids, first_indices = np.unique(ids[order], return_index=True)
    return unique_ids, vectors[order[first_indices]]


def _compute_tile_top_k(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> pa.Table:
    if not len(query_block) or not len(candidate_block):
        return _MATCH_SCHEMA.empty_table()
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(block["vector"])).as_py()
            for block in (query_block, candidate_block)
        ),
    )
    (query_ids, queries), (ids, candidates) = _deduplicate_by_id(
        query_block, n_dims
    ), _deduplicate_by_id(candidate_block, n_dims)
    # Integer products are exact in float64 up to 2^53; beyond that, fall back to Python's arbitrary-precision ints.
    score_bound = (
        math.prod(
            np.abs(matrix.astype(float)).max() + 1 for matrix in (queries, candidates)
        )
        * n_dims
        * len(ids)
    )
    queries, candidates = (
        matrix.astype(float if score_bound < 2**52 else object)
        for matrix in (queries, candidates)
    )

    sorted_lists = SortedLists(candidates)
    k = min(k, len(ids))
    top_indices, scores = [], []
    for batch in np.array_split(queries, math.ceil(len(queries) / _QUERY_BATCH_SIZE)):
        batch_indices, _ = sorted_lists.best(batch, k)
        top_indices.append(batch_indices.ravel())
        scores.append(
            (candidates[batch_indices] * batch[:, None])
            .sum(axis=2)
            .astype(np.int64)
            .ravel()
        )
    return pa.table(
        [
            np.repeat(query_ids, k),
            ids[np.concatenate(top_indices)],
            np.concatenate(scores),
        ],
        schema=_MATCH_SCHEMA,
    )
