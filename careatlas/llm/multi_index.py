"""Inverted multi-index: a product grid of two codebooks, searched by multi-sequence traversal.

See Babenko and Lempitsky, *The inverted multi-index*, CVPR 2012.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

_KMEANS_ITERATIONS = 12
_MAX_MATRIX_CELLS = 1 << 22


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow."""
    vectors = vectors.astype(float)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compute_codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting each point's squared norm, which does not affect ranking."""
    return np.square(codebook).sum(axis=1) - 2 * points @ codebook.T


def _split_into_batches(points: np.ndarray, n_codewords: int) -> list[np.ndarray]:
    return np.array_split(points, len(points) * n_codewords // _MAX_MATRIX_CELLS + 1)


def _fit_kmeans(points: np.ndarray, n_codewords: int) -> np.ndarray:
    codebook = points[:n_codewords].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _compute_codeword_distances(batch, codebook).argmin(axis=1)
                for batch in _split_into_batches(points, n_codewords)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=len(codebook))[:, None]
        np.add.at(sums, assignments, points)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook per vector half. Codewords ``i`` and ``j`` map to cell ``i * n_codewords + j``."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> MultiIndex:
        """Fit both codebooks with k-means. ``sample`` must hold unit vectors of even dimension in random order."""
        return cls(
            tuple(_fit_kmeans(half, n_codewords) for half in np.hsplit(sample, 2))
        )

    @property
    def n_codewords(self) -> int:
        return len(self.codebooks[0])

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells in order of increasing distance, without sorting the full grid.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row, so the next nearest
        cell is on the frontier: the first unvisited cell of some row.
        """
        distances = [
            _compute_codeword_distances(half, codebook)
            for half, codebook in zip(np.hsplit(unit_vectors, 2), self.codebooks)
        ]
        row_order, column_order = (
            np.argsort(half_distances, axis=1, kind="stable")
            for half_distances in distances
        )
        row_costs, column_costs = (
            np.sort(half_distances, axis=1) for half_distances in distances
        )
        column_costs = np.pad(column_costs, ((0, 0), (0, 1)), constant_values=np.inf)

        vector_idx = np.arange(len(unit_vectors))
        next_columns = np.zeros_like(row_order)
        frontier_costs = row_costs + column_costs[:, :1]
        for n_visited in range(self.n_codewords**2):
            row = frontier_costs[:, : n_visited + 1].argmin(axis=1)
            column = next_columns[vector_idx, row]
            yield row_order[vector_idx, row] * self.n_codewords + column_order[
                vector_idx, column
            ]
            next_columns[vector_idx, row] += 1
            frontier_costs[vector_idx, row] = (
                row_costs[vector_idx, row] + column_costs[vector_idx, column + 1]
            )

    def nearest_cells(self, unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
        batches = _split_into_batches(unit_vectors, self.n_codewords)
        return np.concatenate(
            [
                np.column_stack(list(islice(self.traverse(batch), n_cells)))
                for batch in batches
            ]
        )

    def visits_for_recall(
        self, unit_vectors: np.ndarray, similarity: float, target_recall: float
    ) -> int:
        """Return the number of cells to probe to reach ``target_recall`` on synthetic neighbors.

        Each neighbor is generated at exactly the given cosine ``similarity`` to one of ``unit_vectors``.
        """
        noise = np.random.default_rng(
            seed=unit_vectors[0].view(np.uint32)
        ).standard_normal(unit_vectors.shape)
        orthogonal = l2_normalize(
            noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
        )
        neighbor_cells = next(
            self.traverse(
                similarity * unit_vectors + np.sqrt(1 - similarity**2) * orthogonal
            )
        )
        is_retrieved = np.zeros(len(unit_vectors), bool)
        for n_probes, cells in enumerate(self.traverse(unit_vectors), 1):
            is_retrieved |= cells == neighbor_cells
            if is_retrieved.mean() >= target_recall:
                break
        return n_probes
