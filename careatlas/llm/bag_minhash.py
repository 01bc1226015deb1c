"""Texts as multisets of word shingles, their BagMinHash signatures and their exact weighted Jaccard similarity.

See Ertl, *BagMinHash: minwise hashing algorithm for weighted sets*, KDD 2018.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from careatlas.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    expand_run_lengths,
    rolling_hashes,
)

# Arrival times are integer ticks, so they do not depend on how many points are drawn per batch.
_TICKS_PER_UNIT = 2.0**40
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleBags:
    """The 64-bit shingle hashes of a batch of texts, including duplicates, sorted within each text and concatenated."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleBags:
        """Lowercase, split on whitespace and shingle each text. Texts under ``width`` words yield one shingle."""
        words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
        n_words = pc.list_value_length(words).to_numpy()
        encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        padded = np.insert(
            hashes[encoded.indices.to_numpy()],
            np.repeat(np.cumsum(n_words), width - 1),
            0,
        )

        sizes = np.maximum(n_words.astype(np.int64) - width + 1, 1)
        text_idx, position = expand_run_lengths(sizes)
        shingles = mix64(
            rolling_hashes(padded, width)[
                lengths_to_offsets(n_words + width - 1)[text_idx] + position
            ]
        )
        for start, stop in pairwise(lengths_to_offsets(sizes).tolist()):
            shingles[start:stop].sort()
        return cls(shingles, sizes)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Equal multisets have equal digests."""
        bounds = pairwise(lengths_to_offsets(self.sizes).tolist())
        return [
            xxhash.xxh3_128_digest(self.shingles[start:stop]) for start, stop in bounds
        ]

    def _weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(text index, shingle, weight)`` arrays for the distinct shingles of each text."""
        is_first = self.shingles != np.roll(self.shingles, 1)
        is_first[lengths_to_offsets(self.sizes)[:-1]] = True
        first_idx = np.flatnonzero(is_first)
        text_idx = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return (
            text_idx[first_idx],
            self.shingles[first_idx],
            np.diff(first_idx, append=len(text_idx)),
        )

    def signatures(self, length: int) -> np.ndarray:
        """Return ``length`` values per text. Each collides with probability equal to the weighted Jaccard similarity.

        Every shingle has one Poisson process per range of weight levels (0, 1], (1, 2], (2, 4], ..., with a rate equal
        to the range's width. Each point is assigned a level in its range by random bisection and is accepted if the
        shingle's weight reaches that level. It then maps to a random signature slot, which keeps the minimum arrival
        time. A process stops once its time exceeds every slot's value, so the cost barely depends on the weights.
        """
        text_idx, shingles, weights = self._weighted()
        element, level = expand_run_lengths(np.frexp(weights - 1)[1] + 1)
        lower_bound = (1 << level) >> 1
        row, width, cutoff = (
            text_idx[element],
            np.maximum(lower_bound, 1),
            weights[element] - lower_bound,
        )
        seed = mix64(shingles[element] + level.astype(np.uint64))
        elapsed = np.zeros(len(seed), np.int64)

        min_times = np.full((len(self.sizes), length), np.iinfo(np.int64).max)
        n_drawn = 0
        while len(seed):
            draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
            time_bits = mix64(seed + GOLDEN_GAMMA * draws[:, None])
            wait_times = np.log(
                ((time_bits >> 11).view(np.int64) + 0.5) * 2.0**-53
            ) * (-_TICKS_PER_UNIT / width)
            times = elapsed + np.cumsum(wait_times.astype(np.int64), axis=0)
            choice_bits = mix64(time_bits)
            slots = row * length + (((choice_bits >> 32).view(np.int64) * length) >> 32)
            is_accepted = (choice_bits.view(np.int64) & (width - 1)) < cutoff
            np.minimum.at(min_times.ravel(), slots[is_accepted], times[is_accepted])

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[row])
            row, width, cutoff, seed, elapsed = (
                values[active] for values in (row, width, cutoff, seed, times[-1])
            )
            n_drawn += len(draws)
        return min_times

    def band_keys(self, n_bands: int, band_width: int) -> np.ndarray:
        """Return one LSH key per text and signature band, salted so that different bands do not share keys."""
        bands = (
            self.signatures(n_bands * band_width)
            .view(np.uint64)
            .reshape(-1, n_bands, band_width)
        )
        keys = GOLDEN_GAMMA * np.arange(n_bands, dtype=np.uint64)
        for position in range(band_width):
            keys = mix64(keys + bands[:, :, position])
        return keys.view(np.int64)

    def as_sets(self) -> np.ndarray:
        """Return ``shingles`` offset by occurrence index, which reduces multiset intersection to set intersection."""
        _, occurrence = expand_run_lengths(self._weighted()[2])
        return self.shingles + occurrence.astype(np.uint64)

    def similarities(self) -> np.ndarray:
        """Return the pairwise weighted Jaccard similarities: the sum of minimum counts over the sum of maximums."""
        _, inverse, doc_freq = np.unique(
            self.as_sets(), return_inverse=True, return_counts=True
        )
        # Only elements that occur in more than one set need a column.
        is_shared = doc_freq[inverse] > 1
        rows = expand_run_lengths(self.sizes)[0][is_shared]
        columns = np.cumsum(doc_freq > 1)[inverse[is_shared]] - 1

        n_texts = len(self.sizes)
        n_columns = np.count_nonzero(doc_freq > 1)
        intersection = np.zeros((n_texts, n_texts))
        step = max(1, _MAX_MATRIX_CELLS // n_texts)
        for start in range(0, n_columns, step):
            in_chunk = (columns >= start) & (columns < start + step)
            incidence = np.zeros((n_texts, min(step, n_columns - start)), np.float32)
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            intersection += incidence @ incidence.T
        np.fill_diagonal(intersection, self.sizes)
        return intersection / (self.sizes[:, None] + self.sizes - intersection)
