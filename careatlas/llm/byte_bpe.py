"""Byte-level BPE over Arrow batches using ``tokenizers``: encode text to ids with character offsets, and decode it."""

from __future__ import annotations

import base64
import codecs
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from careatlas.functions.columns import ColumnOrName, as_column
from careatlas.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_arrow_slices,
    map_text_slices,
)

# In a vocabulary, printable Latin-1 bytes map to themselves and all other bytes map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
CHARACTER_OF_BYTE = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + n for n, byte in enumerate(_UNPRINTABLE)
}
BYTE_OF_CHARACTER = {character: byte for byte, character in CHARACTER_OF_BYTE.items()}

# Mask of the bytes that never start a whitespace character in UTF-8. The highest whitespace code point is U+3000.
_STARTS_NO_SPACE = ~np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()
_CACHED_BYTES, _CACHE_ENTRY_BYTES = 48 << 20, 130
_WORDS_PER_RUN = 48
_ID = np.dtype("<i4")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer in ``tokenizers`` JSON format. Special tokens in the input are encoded as text."""

    definition: str

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a ``.json`` tokenizer or ``.tiktoken`` ranks from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        content = path.read_text(encoding="utf-8")
        if path.suffix == ".tiktoken":
            entries = (line.split() for line in content.splitlines() if line)
            return cls.from_ranks(
                {base64.b64decode(token): int(rank) for token, rank in entries}
            )

        if not _is_plain_byte_level(json.loads(content)):
            raise ValueError(
                f"{path} is not a plain byte-level tokenizer, so its ids would not give the text back"
            )
        return cls(content)

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a tokenizer that always merges the adjacent pair whose concatenated bytes have the lowest rank."""

        def to_unicode(token: bytes) -> str:
            return token.decode("latin-1").translate(CHARACTER_OF_BYTE)

        final_merges = (
            _find_final_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
        )
        merges = [
            (to_unicode(parts[0]), to_unicode(parts[1]))
            for parts in final_merges
            if len(parts) == 2
        ]
        token_to_id = {to_unicode(token): rank for token, rank in ranks.items()}
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = {"use_regex": True, **(definition["pre_tokenizer"] or {})}
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
        and all(
            chr(character) in definition["model"]["vocab"]
            for character in BYTE_OF_CHARACTER
        )
    )


def _find_final_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair that BPE merges into ``token`` in any context, or more parts if merging cannot produce it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[pair], i)
            for i, pair in enumerate(map(b"".join, pairwise(parts)))
            if pair in ranks
        ]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and its zero-based offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _buffers_to_strings(
    kind: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where the byte-level pre-tokenizer splits regardless of context.

    It always splits before a space or line feed that is not followed by whitespace, and between an ASCII letter and
    a following ASCII non-letter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & _STARTS_NO_SPACE.take(data[1:])
    # The lookahead is invalid at a string's last byte, because the next byte belongs to another string.
    is_split[offsets - 1] = False
    is_letter = (data | 0x20) - ord("a") < 26
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_split


class Codec:
    """Encodes and decodes whole Arrow arrays, calling the tokenizer only for uncached words.

    Words between safe split points can be encoded independently and cached without changing the resulting ids.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words: dict[bytes, bytes] = {}
        self._cached_bytes = 0

        id_to_token = {
            idx: token
            for token, idx in self._tokenizer.get_vocab(with_added_tokens=False).items()
        }
        tokens = {
            idx: token.translate(BYTE_OF_CHARACTER).encode("latin-1")
            for idx, token in id_to_token.items()
        }
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        tokens |= {idx: token.content.encode() for idx, token in special_tokens.items()}
        self._unknown_id = max(tokens) + 1
        self._token_bytes = pa.array(
            [tokens.get(n, _UNKNOWN) for n in range(self._unknown_id + 1)],
            pa.large_binary(),
        )
        self._token_lengths = pc.binary_length(self._token_bytes).to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the offsets that delimit each text's ids."""
        data, text_offsets = _strings_to_buffers(texts)
        is_split = _find_safe_split_points(data, text_offsets)
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)

        words = _buffers_to_strings(
            pa.large_binary(), data, word_offsets
        ).dictionary_encode()
        ids, id_offsets = _strings_to_buffers(
            self._recalled(words.dictionary).take(words.indices)
        )
        return (
            ids.view(_ID),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // _ID.itemsize,
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids via the cache. Frequent words appear early, so a full cache never evicts."""
        keys = words.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known_words.get, keys)), pa.large_binary())
        if not cached.null_count:
            return cached
        is_miss = cached.is_null().to_numpy(zero_copy_only=False)
        encoded = self._tokenized(words.filter(is_miss))
        self._cached_bytes += _CACHE_ENTRY_BYTES * len(encoded) + 2 * encoded.nbytes
        if self._cached_bytes <= _CACHED_BYTES:
            self._known_words.update(
                zip(keys[is_miss], encoded.to_numpy(zero_copy_only=False))
            )
        return pc.replace_with_mask(cached, is_miss, encoded)

    def _tokenized(self, words: pa.Array) -> pa.Array:
        """Tokenize words into packed ids, concatenating them at safe split points to amortize per-call overhead."""
        data, offsets = _strings_to_buffers(words)
        starts_run = ~_find_safe_split_points(data, offsets)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_RUN == 0
        )
        runs = _buffers_to_strings(
            pa.large_string(), data, offsets[starts_run]
        ).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), _ID
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_lengths.take(ids)), offsets
        )
        return _buffers_to_strings(pa.large_binary(), ids, id_offsets * _ID.itemsize)

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's code point range in its text. Tokens that split a character all include it."""
        data, _ = _strings_to_buffers(texts)
        char_counts = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
        token_offsets = lengths_to_offsets(self._token_lengths.take(ids))
        text_starts = np.repeat(
            lengths_to_offsets(pc.utf8_length(texts).to_numpy())[:-1].astype(np.int32),
            np.diff(id_offsets),
        )
        starts = char_counts.take(token_offsets[:-1]) - 1
        ends = char_counts.take(token_offsets[1:] - 1)
        return starts - text_starts, ends - text_starts

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Concatenate each list's token bytes without decoding them as UTF-8, since tokens can split characters."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < self._unknown_id)
        data, offsets = _strings_to_buffers(
            self._token_bytes.take(np.where(is_known, ids, self._unknown_id))
        )
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return _buffers_to_strings(pa.large_binary(), data, offsets[list_offsets]).cast(
            pa.binary()
        )


@lru_cache(maxsize=1)
def codec_of(vocabulary: Vocabulary) -> Codec:
    """Return this Python worker's cached codec. Parallelism is off by default, as Spark runs one worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(vocabulary)


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` of every row into ``(doc_id, ids, starts, ends)`` without a shuffle.

    Token ``i`` covers the code points from ``starts[i]`` up to ``ends[i]``. A null or empty text has no tokens.
    Duplicate rows and rows with a null id get no special handling. ``decode_again`` adds a ``decoded`` column with the
    round-tripped bytes, avoiding the second Python worker per task that calling ``decoded()`` would require.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    fields = dict.fromkeys(("ids", "starts", "ends"), "array<int>") | (
        {"decoded": "binary"} if decode_again else {}
    )

    def encode(texts: pa.Array) -> pa.StructArray:
        codec = codec_of(broadcast_vocab.value)
        ids, id_offsets = codec.encode(texts)
        columns = [
            to_list_array(values, id_offsets)
            for values in (ids, *codec.offsets(texts, ids, id_offsets))
        ]
        if decode_again:
            columns.append(codec.decode(columns[0]))
        return pa.StructArray.from_arrays(columns, list(fields))

    tokens = map_text_slices(encode, ", ".join(map(" ".join, fields.items())))
    return documents.select("doc_id", tokens.alias("tokens")).select(
        "doc_id", "tokens.*"
    )


def _split_partial_utf8(content: bytes) -> tuple[bytes, str, bytes]:
    head_length = len(content[:3]) - len(content[:3].lstrip(_CONTINUATION_BYTES))
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    return (
        content[:head_length],
        decoder.decode(content[head_length:]),
        decoder.getstate()[0],
    )


def decoded(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids into a ``(head, text, tail)`` struct.

    A slice of a longer id sequence may start or end mid-character. ``text`` holds the complete characters, while
    ``head`` and ``tail`` hold the partial bytes that complete those of the adjacent slices. A null array is treated as
    empty. Null ids, unknown ids and invalid UTF-8 become U+FFFD.
    """
    broadcast_vocab = SparkSession.active().sparkContext.broadcast(vocabulary)
    fields = pa.struct({"head": pa.binary(), "text": pa.string(), "tail": pa.binary()})

    def decode(id_lists: pa.ListArray) -> pa.StructArray:
        return pa.array(
            list(
                map(
                    _split_partial_utf8,
                    codec_of(broadcast_vocab.value).decode(id_lists).to_pylist(),
                )
            ),
            fields,
        )

    def row_bytes(id_lists: pa.ListArray) -> pa.Array:
        return pc.multiply(
            pc.list_value_length(id_lists).fill_null(0).cast("int64"), _ID.itemsize
        )

    return map_arrow_slices(
        decode,
        "head binary, text string, tail binary",
        as_column(ids).cast("array<int>"),
        row_bytes,
    )
