"""Check multi-index traversal, duplicate links and recall against brute-force references."""

from __future__ import annotations

import math

import numpy as np
import pytest

from careatlas.llm.embedding_duplicates import (
    IndexSettings,
    find_embedding_components,
    estimate_link_recall,
)
from careatlas.llm.multi_index import MultiIndex, l2_normalize
from careatlas.sources.tables import create_literal_table
from tests.llm.support import add_clashing_columns, reference_connected_components
from tests.support import bag, collect_tuples

THRESHOLD = 0.93


def make_embeddings_df(spark, rows):
    return add_clashing_columns(
        create_literal_table(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def random_unit_vectors(rng, count, dim=64):
    return l2_normalize(rng.standard_normal((count, dim)))


def make_neighbours(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - np.square(cosine)) * orthogonal


def brute_force_adjacency(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= THRESHOLD)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def compute_components(spark, vectors, labels, settings):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return sorted(
        collect_tuples(
            find_embedding_components(
                make_embeddings_df(spark, rows), THRESHOLD, settings
            )
        )
    )


def test_nearest_cells_returns_all_cells_ordered_by_distance():
    unit_vectors = random_unit_vectors(np.random.default_rng(0), 200, 8)
    index = MultiIndex.fit(unit_vectors, 6)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    expected = np.argsort(
        np.linalg.norm(unit_vectors[:, None] - centroids, axis=2), axis=1
    )
    assert np.array_equal(index.nearest_cells(unit_vectors, 36), expected)


def test_large_index_reaches_target_recall_with_few_probes():
    unit_vectors = random_unit_vectors(np.random.default_rng(0), 2048)
    assert (
        MultiIndex.fit(unit_vectors, 128).visits_for_recall(
            unit_vectors, THRESHOLD, 0.99
        )
        < 0.03 * 128**2
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = random_unit_vectors(rng, 2000)
    cosines = np.where(np.arange(2000) % 4, THRESHOLD + 1e-6, THRESHOLD - 1e-6)[:, None]
    vectors = np.vstack([originals, 3 * make_neighbours(rng, originals, cosines)])
    labels = np.zeros(4000, int)
    actual = np.array(
        [
            n_links
            for _, n_links, _, _ in compute_components(
                spark, vectors, labels, IndexSettings()
            )
        ]
    )
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert expected.sum() == 3000 and (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_recall_estimate_matches_brute_force_for_low_recall_search(spark):
    rng = np.random.default_rng(0)
    originals = random_unit_vectors(rng, 1200)
    vectors = np.vstack([originals, make_neighbours(rng, originals, 0.94)])
    labels = np.zeros(2400, int)
    embeddings_df = make_embeddings_df(
        spark, zip(range(2400), vectors.tolist(), labels.tolist())
    )
    components_df = find_embedding_components(
        embeddings_df, THRESHOLD, IndexSettings(recall=0.5)
    )
    n_found = sum(
        n_links
        for vec_id, n_links, _, _ in collect_tuples(components_df)
        if vec_id % 3 == 0
    )
    expected = n_found / brute_force_adjacency(vectors, labels)[::3].sum()
    assert (
        0.45
        < estimate_link_recall(embeddings_df, components_df, THRESHOLD, every=3)
        == expected
        < 0.8
    )


def test_dense_clusters_duplicates_and_chains_match_brute_force_with_small_tiles(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    centre, *others = random_unit_vectors(rng, 60, 15)
    cluster = make_neighbours(
        rng, np.tile(centre, (200, 1)), rng.uniform(0.94, 0.999, (200, 1))
    )
    chain = [others[:1]]
    for _ in range(12):
        chain.append(make_neighbours(rng, np.array(chain[-1]), 0.95))
    vectors = rng.permutation(np.vstack([cluster, others, *chain, *[cluster[:3]] * 20]))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = brute_force_adjacency(vectors, labels)
    component_ids = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (key, adjacency[key].sum(), component_ids[key], component_ids[key] == key)
        for key in component_ids
    ]
    assert (
        compute_components(
            spark, vectors, labels, IndexSettings(recall=1.0, tile_rows=32)
        )
        == expected
    )


def test_links_are_independent_of_tile_size(spark):
    rng = np.random.default_rng(0)
    originals = random_unit_vectors(rng, 600)
    vectors = np.vstack([originals, make_neighbours(rng, originals, 0.94)])
    labels = np.zeros(1200, int)
    small, large = (
        compute_components(spark, vectors, labels, IndexSettings(0.7, tile_rows=n))
        for n in (128, 32_768)
    )
    assert small == large and 0 < sum(n_links for _, n_links, _, _ in large) < 1200


def test_duplicate_id_uses_smallest_valid_vector(spark, either_size):
    duplicate_id_rows = [(2, [1.0, 0.0], 0), (2, [0.0, 1.0], 0), (2, [0.0, 0.0], 0)]
    rows = [
        *duplicate_id_rows,
        (1, [1.0, 0.0], 0),
        (3, [0.0, 1.0], 0),
        (4, [0.1, 1.0], 0),
    ]
    expected = [
        *[(2, 2, 2, True)] * 3,
        (1, 0, 1, True),
        (3, 2, 2, False),
        (4, 2, 2, False),
    ]
    assert bag(
        find_embedding_components(make_embeddings_df(spark, rows), THRESHOLD)
    ) == bag(expected)


def test_invalid_and_unmatched_rows_are_singletons(spark):
    linked = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300], 0),
        (3, [1e-300, 1e-302, 0.0], 0),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    isolated = [
        *((key, vector, 0) for key, vector in enumerate(invalid, 10)),
        (4, [1.0, 0.0], 1),
        (None, [1.0, 0.0], 0),
    ]
    isolated += [(5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    expected = [(key, 2, 1, key == 1) for key, _, _ in linked] + [
        (key, 0, key, True) for key, _, _ in isolated
    ]
    assert bag(
        find_embedding_components(
            make_embeddings_df(spark, linked + isolated), THRESHOLD
        )
    ) == bag(expected)


def test_empty_input_and_invalid_threshold(spark):
    assert find_embedding_components(make_embeddings_df(spark, []), THRESHOLD).isEmpty()
    with pytest.raises(ValueError, match="between 0 and 1"):
        find_embedding_components(make_embeddings_df(spark, []), 0)
