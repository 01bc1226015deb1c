"""Check sum-of-squares bin packing against brute force, and packed sequences against whole-document tokenization."""

from __future__ import annotations

import os
import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careatlas.llm import queries
from careatlas.llm.byte_bpe import Vocabulary
from careatlas.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    pack_sum_of_squares,
)
from careatlas.sources.tables import create_literal_table, read_input
from tests.llm.support import make_documents_df
from tests.support import bag, collect_tuples


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            chunk = token_ids[max(end - capacity, 0) : end]
            yield doc_id, chunk_index, end - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_gapless_sequences(packed_df, capacity):
    rows = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values("offset")
    )
    end_offsets = rows.groupby("sequence_id")["length"].cumsum()
    assert (
        rows["offset"] + rows["length"] == end_offsets
    ).all() and end_offsets.max() <= capacity
    return rows.sequence_id.nunique()


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps = {}
    for length, chosen_bin, offset in zip(
        lengths, *pack_sum_of_squares(lengths, 12), strict=True
    ):

        def placement_cost(target_bin):
            counts = Counter(
                gap - length * (bin_id == target_bin) for bin_id, gap in gaps.items()
            )
            return (
                sum(count**2 for gap, count in counts.items() if gap),
                gaps[target_bin],
            )

        feasible_bins = [bin_id for bin_id, gap in gaps.items() if gap >= length]
        assert (
            placement_cost(chosen_bin) == min(map(placement_cost, feasible_bins))
            if feasible_bins
            else chosen_bin not in gaps
        )
        assert offset == 12 - gaps.get(chosen_bin, 12)
        gaps[chosen_bin] = 12 - offset - length


def test_prefers_frequent_gap_size_over_best_fit():
    bins, _ = pack_sum_of_squares([7, 6, 6, 6, 2], 10)
    assert bins[-1] in (1, 2, 3)


def test_sample_chunks_match_reference_and_pack_with_little_padding(spark, sample_dir):
    chunks = list(
        expected_chunks(
            collect_tuples(
                read_input(spark, sample_dir, "documents"), "doc_id", "text"
            ),
            1024,
        )
    )
    packed_df = queries.packing_plan(spark, sample_dir)
    assert bag(packed_df.drop("sequence_id", "offset")) == bag(
        (*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in chunks
    )
    assert (
        count_gapless_sequences(packed_df, 1024)
        <= 1.01 * sum(chunk[3] for chunk in chunks) / 1024
    )


def test_edge_case_rows_round_trip_through_multi_block_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (None, "x"),
        *((n, " a" * n) for n in (6, 7, 8, 15, 4000)),
    ]
    chunks_df = chunk_documents(
        make_documents_df(spark, rows),
        Vocabulary.load("byte_bpe_50k.json"),
        8,
        end_id=2,
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("'old' AS offset", "*", "'old' AS sequence_id"),
        8,
        block_pieces=50,
    )
    expected = list(expected_chunks(rows, 8))
    assert bag(packed_df.drop("sequence_id", "offset")) == bag(expected)

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(packed_df, 8)
    unpacked = [
        (doc_id, ids[4 * offset : 4 * (offset + length)])
        for _, ids, spans in sequences
        for offset, length, doc_id in spans
    ]
    assert bag(unpacked) == bag((chunk[0], chunk[-1]) for chunk in expected)


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(queries.build_training_pieces(make_documents_df(spark, [])), 1024)
    ).isEmpty()


@pytest.mark.parametrize("length", [0, 9, None])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 8"):
        pack_pieces(
            create_literal_table(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )
