"""Check Karmarkar-Karp differencing against a reference implementation, and verify shard invariants."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from careatlas.llm import queries
from careatlas.llm.sharding import assign_shards, partition_by_differencing
from tests.llm.support import make_documents_df
from tests.support import bag


def reference_karmarkar_karp(sizes, n_parts):
    partitions = [
        (index, [size] + [0] * (n_parts - 1)) for index, size in enumerate(sizes)
    ]
    while len(partitions) > 1:
        (index, first), (_, second), *partitions = sorted(
            partitions, key=lambda p: (p[1][-1] - p[1][0], p[0])
        )
        partitions.append(
            (index, sorted(map(sum, zip(first, reversed(second))), reverse=True))
        )
    return partitions[0][1]


@given(st.lists(st.integers(1, 50), min_size=1, max_size=30), st.integers(1, 8))
def test_differencing_matches_reference(sizes, n_parts):
    assert np.bincount(
        partition_by_differencing(sizes, n_parts), sizes, n_parts
    ).tolist() == reference_karmarkar_karp(sizes, n_parts)


def test_differencing_beats_greedy_on_textbook_example():
    # Greedy assignment (largest item first, to the smaller partition) gives totals of 17 and 13.
    assert np.bincount(
        partition_by_differencing([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4]
    ).tolist() == [16, 14]


def sorted_shard_sizes(assignments):
    for slots in assignments.groupby("shard").slot.agg(sorted):
        assert slots == list(range(len(slots)))
    assert assignments.groupby(["size", "text_crc32"]).shard.nunique().max() == 1
    return sorted(assignments.groupby("shard")["size"].sum())


def test_sample_shards_are_balanced_within_a_few_bytes(spark, sample_dir):
    shard_sizes = sorted_shard_sizes(
        queries.balanced_shards(spark, sample_dir).toPandas()
    )
    assert len(shard_sizes) == 8 and shard_sizes[-1] - shard_sizes[0] <= 16


def test_multilevel_sharding_isolates_large_duplicate_group_and_balances_other_shards(
    spark, as_if_large
):
    rng = random.Random(0)
    texts = [
        f"{n}{'é' * rng.randrange(100)}" if n % 3 else "copy" * 25 for n in range(3000)
    ]
    *others, largest = sorted_shard_sizes(
        assign_shards(
            make_documents_df(spark, enumerate(texts)), 8, block_items=100
        ).toPandas()
    )
    assert largest == 1000 * 101
    assert len(others) == 7 and others[-1] - others[0] <= 0.005 * others[0]


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é"), (None, "x"), (4, "long " * 400_000)]
    assignments_df = assign_shards(make_documents_df(spark, rows), 8)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert bag(assignments_df, "doc_id", "size", "text_crc32") == bag(
        (k, len(b) + 1, zlib.crc32(b)) for k, b in encoded
    )
    assert sorted_shard_sizes(assignments_df.toPandas()) == [2, 2, 6, 2_000_001]
    assert bag(
        assign_shards(make_documents_df(spark, reversed(rows)).coalesce(1), 8)
    ) == bag(assignments_df)


def test_empty_input_and_invalid_shard_count(spark):
    assert assign_shards(make_documents_df(spark, []), 8).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_documents_df(spark, []), 0)
