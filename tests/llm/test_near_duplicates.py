"""Check MinHash signatures against exact weighted Jaccard similarity, and clusters against all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from careatlas.llm import near_duplicates, queries
from careatlas.llm.bag_minhash import ShingleBags
from careatlas.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from careatlas.llm.tiles import compare_in_tiles
from careatlas.sources.tables import read_input
from tests.llm.support import (
    make_documents_df,
    reference_connected_components,
    random_words,
)
from tests.support import bag, collect_tuples


def shingles(text, width=5):
    """Return the word shingles of a text, numbering each occurrence to represent the multiset as a set."""
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )
    return {
        f"{shingle}{occurrence}"
        for shingle, count in counts.items()
        for occurrence in range(count)
    }


def jaccard(first, second):
    intersection_size = len(first & second)
    return intersection_size / (len(first) + len(second) - intersection_size)


def brute_force_clusters(rows):
    shingle_sets = sorted(
        ((doc_id, shingles(text)) for doc_id, text in rows),
        key=lambda entry: len(entry[1]),
    )
    pairs = combinations(shingle_sets, 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 5 * len(a) >= 4 * len(b) and jaccard(a, b) >= 0.8
    ]
    return reference_connected_components(dict(shingle_sets), edges)


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        (words[position],) = random_words(rng, 1)
    return words


@given(
    st.lists(st.text("aB \n\N{NO-BREAK SPACE}", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_similarities_are_exact(texts, width):
    expected = [
        [jaccard(shingles(a, width), shingles(b, width)) for b in texts] for a in texts
    ]
    assert ShingleBags.of(pa.array(texts), width).similarities().tolist() == expected


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 3, "a " * 7),
        ("a " * 1000 + "b", "a " * 600 + "b " * 90),
        ("a b c d e f g h", "a b c d e e e x"),
        ("a b", "c d"),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    first, second = ShingleBags.of(pa.array(texts), 1).signatures(20_000)
    assert (first == second).mean() == pytest.approx(
        jaccard(*(shingles(text, 1) for text in texts)), abs=0.015
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        " ".join(random_words(random.Random(0), count)) for count in (0, 3, 40, 5000)
    ]
    unbatched_signatures = [
        ShingleBags.of(pa.array([text]), 5).signatures(64)[0] for text in texts
    ]
    assert np.array_equal(
        ShingleBags.of(pa.array(texts), 5).signatures(64), unbatched_signatures
    )


def test_miss_probability_is_negligible_at_threshold():
    assert NearDuplicateSettings().miss_probability(0.8) < 3e-5
    assert NearDuplicateSettings().miss_probability(0.85) < 1e-7


@pytest.mark.parametrize(
    "block_shingles", [300_000, 4000], ids=["whole cells", "split cells"]
)
def test_clusters_match_brute_force(spark, as_if_large, block_shingles):
    rng = random.Random(0)
    original, passage, chain = (random_words(rng, 150) for _ in range(3))
    texts = [apply_random_edits(rng, original, rng.randrange(1, 7)) for _ in range(60)]
    texts += [passage + random_words(rng, rng.randrange(10, 80)) for _ in range(30)]
    texts += [chain := apply_random_edits(rng, chain, 3) for _ in range(12)]
    texts += [texts[0]] * 50 + [["again"] * count for count in (10, 84, 104, 400)]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    result_df = find_near_duplicate_classes(
        make_documents_df(spark, rows),
        NearDuplicateSettings(block_shingles=block_shingles),
    )
    assert dict(
        collect_tuples(result_df, "doc_id", "class_id")
    ) == brute_force_clusters(rows)


def test_large_near_duplicate_cluster_skips_tiled_comparison(spark, monkeypatch):
    rng = random.Random(0)
    original = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(1500)
    ]
    monkeypatch.delattr(near_duplicates, "compare_in_tiles")
    result_df = find_near_duplicate_classes(
        make_documents_df(spark, rows), NearDuplicateSettings(block_shingles=50_000)
    )
    assert set(collect_tuples(result_df, "class_id")) == {(0,)}


def test_texts_sharing_only_a_template_skip_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(0)
    template = random_words(rng, 170)
    pages = [template + random_words(rng, 30) for _ in range(600)]
    rows = list(
        enumerate(map(" ".join, pages + [[*page, "edited"] for page in pages[:50]]))
    )
    compared_row_counts = []

    def spy_compare_in_tiles(candidates_df, *args, **kwargs):
        compared_row_counts.append(candidates_df.count())
        return compare_in_tiles(candidates_df, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", spy_compare_in_tiles)
    result_df = find_near_duplicate_classes(
        make_documents_df(spark, rows), NearDuplicateSettings(block_shingles=50_000)
    )
    assert bag(result_df, "doc_id", "class_id") == bag(
        (doc_id, doc_id % 600) for doc_id, _ in rows
    )
    assert compared_row_counts == [0]


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        collect_tuples(read_input(spark, sample_dir, "documents"), "doc_id", "text")
    )
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert bag(result_df) == bag(
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id in expected.items()
    )


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    rng = random.Random(0)
    long_text, suffix = (" ".join(random_words(rng, 200_000)) for _ in range(2))
    retained_rows = [
        (1, None),
        (4, "Two words"),
        (6, "a"),
        (7, long_text),
        (9, f"{long_text} {suffix}"),
        *[(None, "a")] * 2,
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (5, "two\tWORDS"),
        (6, "a"),
        (6, "b"),
        (8, f"new {long_text}"),
    ]
    documents_df = make_documents_df(spark, duplicate_rows + retained_rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.schema.simpleString() == documents_df.schema.simpleString()
    assert bag(deduplicated_df, "doc_id", "text") == bag(retained_rows)


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
