"""Check no-random-access (NRA) top-k search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from careatlas.llm import queries
from careatlas.llm.top_k import (
    SortedLists,
    quantize_embeddings,
    find_top_inner_products,
)
from careatlas.sources.tables import create_literal_table
from tests.llm.support import add_clashing_columns
from tests.support import assert_same_table, bag, run_sql


def make_vectors_df(spark, rows):
    return add_clashing_columns(
        create_literal_table(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scores, key=lambda entry: (-entry[0], entry[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.integers(1, 5),
    st.integers(1, 6),
    st.sampled_from([0, 1, 99]),
)
def test_score_bounds_select_exact_top_k(seed, n, dim, k, max_abs):
    vectors = (
        np.random.default_rng(seed)
        .integers(-max_abs, max_abs + 1, (n + 7, dim))
        .astype(float)
    )
    candidates = vectors[:n]
    query_vectors = vectors[n:]
    k = min(k, n)
    expected = np.argsort(-query_vectors @ candidates.T, axis=1, kind="stable")[:, :k]
    assert np.array_equal(
        np.sort(SortedLists(candidates).best(query_vectors, k)[0]), np.sort(expected)
    )


def test_scan_stops_early_once_no_other_candidate_can_reach_top_k():
    candidates = np.random.default_rng(0).integers(-9, 10, (1000, 4)).astype(float)
    candidates[[17, 500]] = [90, -90, 90, 90]
    top_indices, scan_depths = SortedLists(candidates).best(
        np.array([[1.0, -1, 1, 1]]), 2
    )
    assert (top_indices.tolist(), scan_depths.tolist()) == ([[17, 500]], [250])


def test_tiled_search_matches_brute_force_with_ties_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).integers(-2, 3, (300, 6))
    vectors[::3] = 2
    rows = list(enumerate(vectors.tolist(), -100))
    result_df = find_top_inner_products(
        make_vectors_df(spark, rows[::7]), make_vectors_df(spark, rows), 5, 16, 40
    )
    assert bag(result_df) == bag(brute_force_top_k(rows[::7], rows, 5))


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [
        (0, [3_000_000_001, 1]),
        (1, [3_000_000_001, 1]),
        (2, [3_000_000_001, 2]),
        (3, [-5, 0]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    assert bag(find_top_inner_products(vectors_df, vectors_df, 2)) == bag(
        brute_force_top_k(rows, rows, 2)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [0.75]),
        (2, []),
        (3, [0.0, 0.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = quantize_embeddings(
        add_clashing_columns(
            create_literal_table(
                spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
            )
        ),
        256,
    )
    rows = [(0, [256, -1]), (1, [128]), (2, []), (3, [0, 0])]
    assert bag(find_top_inner_products(vectors_df, vectors_df, 5)) == bag(
        brute_force_top_k(rows, rows, 5)
    )
    assert find_top_inner_products(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert find_top_inner_products(vectors_df.limit(0), vectors_df, 5).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        find_top_inner_products(vectors_df, vectors_df, 0)


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_same_table(
        result_df.toArrow(), run_sql(queries.NEAREST_EMBEDDINGS_SQL, sample_dir)
    )
