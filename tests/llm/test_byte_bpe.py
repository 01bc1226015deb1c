"""Check token ids against tiktoken, offsets against full-text tokenization, and decoding with round trips."""

from __future__ import annotations

import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careatlas.llm import byte_bpe, queries
from careatlas.llm.batches import to_list_array
from careatlas.llm.byte_bpe import Codec, Vocabulary, decoded, encode_documents
from careatlas.sources.tables import create_literal_table, read_input
from tests.llm.support import make_documents_df
from tests.support import bag, get_query_plan, collect_tuples

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'.,@[`{1éß語\N{GRINNING FACE}",
    "  ",
    "s",
    "'ll",
    "The",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(
    ("name", "cached_bytes"),
    [("byte_bpe_50k.tiktoken", 10**8), ("byte_bpe_50k.json", 3000)],
)
def test_codec_matches_reference_tokenizers_on_arbitrary_text(
    by_ranks, monkeypatch, name, cached_bytes
):
    monkeypatch.setattr(byte_bpe, "_CACHED_BYTES", cached_bytes)
    vocab = Vocabulary.load(name)
    codec = Codec(vocab)
    reference_tokenizer = Tokenizer.from_str(vocab.definition)
    reference_tokenizer.encode_special_tokens = True

    @settings(max_examples=400)
    @given(TEXTS)
    def assert_matches_reference(texts):
        batch = pa.array(["skipped", *texts])[1:]
        ids, boundaries = codec.encode(batch)
        assert to_list_array(ids, boundaries).to_pylist() == [
            by_ranks.encode_ordinary(text) for text in texts
        ]
        offsets = list(zip(*codec.offsets(batch, ids, boundaries)))
        assert offsets == [
            span for text in texts for span in reference_tokenizer.encode(text).offsets
        ]
        assert codec.decode(to_list_array(ids, boundaries)).to_pylist() == [
            text.encode() for text in texts
        ]

    assert_matches_reference()


def test_merges_match_tiktoken_for_every_token_inside_longer_word(by_ranks, vocabulary):
    texts = [by_ranks.decode([token_id]) * 2 for token_id in range(by_ranks.n_vocab)]
    ids, _ = Codec(vocabulary).encode(pa.array(texts))
    assert np.array_equal(
        ids, np.concatenate([by_ranks.encode_ordinary(text) for text in texts])
    )


def test_edge_case_rows_round_trip(spark, by_ranks, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "é "),
        (3, "é "),
        (None, "x" * 3000),
        (4, "Très long. " * 200_000),
    ]
    encoded = encode_documents(make_documents_df(spark, rows), vocabulary)
    result = encoded.select(
        "doc_id", "ids", decoded("ids", vocabulary)["text"].alias("text")
    )
    assert bag(result) == bag(
        (doc_id, by_ranks.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    )
    assert encode_documents(make_documents_df(spark, []), vocabulary).isEmpty()


def test_replaces_invalid_utf8_bytes(spark, by_ranks, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert collect_tuples(encode_documents(malformed_df, vocabulary), "ids") == [
        (by_ranks.encode_ordinary("a�"),)
    ]


def test_decoding_preserves_partial_bytes_when_split_mid_character(
    spark, by_ranks, vocabulary
):
    ids = by_ranks.encode_ordinary("a\N{GRINNING FACE}b")
    ids_df = create_literal_table(
        spark,
        [(ids[:2],), (ids[2:],), (None,), ([ids[0], None, -1, 10**6],)],
        "ids array<int>",
    )
    first, second, missing, unknown = (
        row[0] for row in ids_df.select(decoded("ids", vocabulary)).collect()
    )
    assert (first.text, (first.tail + second.head).decode(), second.text) == (
        "a",
        "\N{GRINNING FACE}",
        "b",
    )
    assert (missing, unknown) == ((b"", "", b""), (b"", "a" + "�" * 3, b""))


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level tokenizer"):
        Vocabulary.load("word_bpe_49k.json")


def test_token_digests_match_reference_on_sample_data(spark, sample_dir, by_ranks):
    def build_expected_row(doc_id, text):
        ids = by_ranks.encode_ordinary(text)
        hash_inputs = " ".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            len(text),
        )

    result = queries.token_digests(spark, sample_dir)
    assert "Exchange" not in get_query_plan(result)
    documents = collect_tuples(
        read_input(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert bag(result) == bag(build_expected_row(*row) for row in documents)
