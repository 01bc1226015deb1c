"""Interpolated Kneser-Ney character models, estimated with Spark aggregations and stored as sorted hash arrays.

See Chen and Goodman, *An empirical study of smoothing techniques for language modeling*, 1998. Text is normalized to
lowercase words, each followed by one space; digits, punctuation and symbols are treated as word separators.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from careatlas.llm.batches import (
    lengths_to_offsets,
    mix64,
    configure_executors,
    sanitize_text,
    expand_run_lengths,
    iter_text_slices,
    rolling_hashes,
)

_SPACE = np.uint32(ord(" "))
_UNSEEN_CHARACTER = 2.0**-16
_POSITIONS_AT_ONCE = 1 << 21
_PASSAGE_CHARACTERS = 128
_OCCURRENCES = "lang string, length int, context long, gram long, longer_gram long, occurrences long"


@dataclass(frozen=True)
class SortedHashTable:
    """A lookup table that uses binary search over sorted 64-bit keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: pa.ChunkedArray, values: pa.ChunkedArray) -> SortedHashTable:
        unique_keys, first_indices = np.unique(keys.to_numpy(), return_index=True)
        return cls(unique_keys, values.to_numpy()[first_indices])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """The discounted conditional probability of each n-gram and the backoff weight of each context."""

    shares: SortedHashTable
    backoffs: SortedHashTable


class _NGrams(NamedTuple):
    """Dictionary-encoded n-grams ending at consecutive character positions in a batch of texts."""

    first_position: int
    distinct: np.ndarray  # One row of code points per distinct n-gram.
    at_position: (
        np.ndarray
    )  # Index into ``distinct`` of the n-gram ending at each position.

    def hashes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``(context, gram)`` hashes for the suffixes of length 1, 2, ... of each distinct n-gram."""
        reversed_chars = self.distinct.T[::-1].astype(np.uint64)
        levels = [(np.zeros_like(reversed_chars[0]), mix64(reversed_chars[0]))]
        for preceding_chars in reversed_chars[1:]:
            levels.append(
                tuple(
                    mix64(suffix_hashes + preceding_chars)
                    for suffix_hashes in levels[-1]
                )
            )
        return [
            (context.view(np.int64), gram.view(np.int64)) for context, gram in levels
        ]


@cache
def _build_word_character_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), bool)
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
        table[match.start() : match.end()] = True
    return table


class _NormalizedCharacters:
    """Normalized code points for a batch of texts. Each text is left-padded with spaces as its initial context."""

    def __init__(self, texts: pa.Array, order: int) -> None:
        lowered = [f"{text} " for text in pc.utf8_lower(texts).to_pylist()]
        code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
        is_word_char = _build_word_character_table().take(code_points)
        keep_mask = is_word_char | np.roll(is_word_char, 1)
        self.order = order
        self.borders = lengths_to_offsets(
            np.add.reduceat(
                keep_mask,
                lengths_to_offsets(list(map(len, lowered)))[:-1],
                dtype=np.int32,
            )
        )
        pad_positions = np.repeat(self.borders[:-1], order - 1)
        self._padded = np.insert(
            np.where(is_word_char, code_points, _SPACE)[keep_mask],
            pad_positions,
            _SPACE,
        )

    def grams(self) -> Iterator[_NGrams]:
        """Yield all n-grams in chunks of bounded size."""
        for chunk_start in range(0, self.borders[-1], _POSITIONS_AT_ONCE):
            positions_per_text = np.diff(
                np.clip(self.borders, chunk_start, chunk_start + _POSITIONS_AT_ONCE)
            )
            starts = np.repeat(
                np.arange(len(positions_per_text)) * (self.order - 1),
                positions_per_text,
            )
            starts += np.arange(len(starts))
            chunk = self._padded[chunk_start : chunk_start + starts[-1] + self.order]
            encoded = pa.array(
                rolling_hashes(chunk, self.order).take(starts)
            ).dictionary_encode()
            gram_indices = encoded.indices.to_numpy().astype(np.intp)
            distinct_starts = np.empty(len(encoded.dictionary), np.intp)
            distinct_starts[gram_indices] = starts
            yield _NGrams(
                chunk_start,
                sliding_window_view(chunk, self.order)[distinct_starts],
                gram_indices,
            )


class PassageCosts(NamedTuple):
    """Code lengths of texts split into consecutive, nearly equal passages. A text with no words has one empty passage."""

    firsts: np.ndarray  # Index of each text's first passage.
    lengths: np.ndarray  # Character count of each passage.
    bits: np.ndarray  # Code length of each passage under each model.

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.firsts)


def compute_passage_costs(
    texts: pa.Array, models: Sequence[CharacterModel], order: int
) -> PassageCosts:
    """Compute code lengths per passage. Contexts span passage boundaries, so passage costs sum to the text's cost."""
    characters = _NormalizedCharacters(texts, order)
    text_lengths = np.diff(characters.borders)
    n_passages = text_lengths // _PASSAGE_CHARACTERS + 1
    text_idx, passage_idx = expand_run_lengths(n_passages)
    offsets = np.append(
        0,
        characters.borders[text_idx]
        + text_lengths[text_idx] * (passage_idx + 1) // n_passages[text_idx],
    )

    bits = np.zeros((len(text_idx), len(models)))
    for grams in characters.grams():
        chunk_offsets = np.clip(
            offsets - grams.first_position, 0, len(grams.at_position)
        )
        chunk_passages = np.flatnonzero(np.diff(chunk_offsets))
        levels = [
            [np.unique(keys, return_inverse=True) for keys in level]
            for level in grams.hashes()
        ]
        for model_idx, model in enumerate(models):
            probability = np.full(len(grams.distinct), _UNSEEN_CHARACTER)
            for (contexts, context_indices), (suffixes, suffix_indices) in levels:
                probability *= model.backoffs.get(contexts, 1.0)[context_indices]
                probability += model.shares.get(suffixes, 0.0)[suffix_indices]
            bits[chunk_passages, model_idx] -= np.add.reduceat(
                np.log2(probability).take(grams.at_position),
                chunk_offsets[chunk_passages],
            )
    return PassageCosts(lengths_to_offsets(n_passages)[:-1], np.diff(offsets), bits)


def _iter_ngram_occurrences(
    language: pa.Scalar, texts: pa.Array, order: int
) -> Iterator[pa.RecordBatch]:
    """Yield n-grams of every length up to ``order``, with one row per distinct left extension in each chunk."""
    for grams in _NormalizedCharacters(texts, order).grams():
        counts = np.bincount(grams.at_position)
        levels = grams.hashes()
        for length, (context, gram) in enumerate(levels, 1):
            longer_grams, first_indices = np.unique(
                levels[min(length, order - 1)][1], return_index=True
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(first_indices)),
                    "length": np.full(len(first_indices), length, np.int32),
                    "context": context[first_indices],
                    "gram": gram[first_indices],
                    "longer_gram": longer_grams,
                    "occurrences": counts[first_indices],
                }
            )


def fit_character_models(sample_df: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Fit one model per ``lang`` whose ``text`` contains words, with at most ``order`` n-grams per sampled character."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for row_slice in iter_text_slices(texts):
                    yield from _iter_ngram_occurrences(
                        language, texts[row_slice], order
                    )

    configure_executors(sample_df.sparkSession)
    occurrences_df = sample_df.select(
        "lang", sanitize_text("text").alias("text")
    ).mapInArrow(count_ngrams, _OCCURRENCES)
    # Use raw counts for the highest order and continuation counts (distinct preceding characters) for lower orders.
    gram_count = when(col("length") == order, F.sum("occurrences")).otherwise(
        count_distinct("longer_gram")
    )
    counts_df = (
        occurrences_df.repartition("lang", "length")
        .groupBy("lang", "length", "context", "gram")
        .agg(gram_count.alias("n"))
    )

    level_window = Window.partitionBy("lang", "length")
    context_window = Window.partitionBy("lang", "length", "context")
    n_singletons, n_doubletons = (
        count_if(col("n") == frequency).over(level_window) + 1 for frequency in (1, 2)
    )
    discount = n_singletons / (n_singletons + 2 * n_doubletons)
    context_total = F.sum("n").over(context_window)
    entries = counts_df.select(
        "lang",
        "gram",
        "context",
        ((col("n") - discount) / context_total).cast("float").alias("share"),
        (discount * count("*").over(context_window) / context_total)
        .cast("float")
        .alias("backoff"),
    ).toArrow()

    def build_model(language: str) -> CharacterModel:
        lang_entries = entries.filter(pc.equal(entries["lang"], language))
        return CharacterModel(
            SortedHashTable.of(lang_entries["gram"], lang_entries["share"]),
            SortedHashTable.of(lang_entries["context"], lang_entries["backoff"]),
        )

    return {
        language: build_model(language)
        for language in sorted(entries["lang"].unique().to_pylist())
    }
