"""An inverted multi-index for unit vectors (Babenko and Lempitsky, 2012)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Number of vectors per block, which bounds the size of the vector-to-codeword distance matrix in memory.
BLOCK_ROWS = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(
        min=np.finfo(float).tiny
    )


@dataclass(frozen=True)
class MultiIndex:
    """An index with one codebook per vector half. Cells of the product grid have the id ``row * side + column``."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, codebook_size: int) -> Self:
        first_half, second_half = np.array_split(sample, 2, axis=1)
        return cls(
            (
                _fit_k_means(first_half, codebook_size),
                _fit_k_means(second_half, codebook_size),
            )
        )

    @property
    def side(self) -> int:
        return len(self.codebooks[0])

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return each vector's ``num_cells`` nearest cells in order of distance, starting with its assigned cell."""
        blocks = np.array_split(vectors, len(vectors) // BLOCK_ROWS + 1)
        return np.concatenate(
            [
                self._multi_sequence(block, min(num_cells, self.side**2))
                for block in blocks
            ]
        )

    def visits_for(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate how many cells each vector must probe to reach ``recall`` on pairs with similarity ``cosine``.

        Recall is measured on the hardest pairs: each sampled vector and a random vector at exactly that similarity.
        """
        noise = np.random.default_rng(0).normal(size=sample.shape)
        orthogonal = unit(noise - sample * (noise * sample).sum(axis=1, keepdims=True))
        neighbours = cosine * sample + np.sqrt(1 - cosine**2) * orthogonal
        num_probes = 8
        while True:
            sample_cells = self.nearest_cells(sample, num_probes)
            neighbour_cells = self.nearest_cells(neighbours, num_probes)
            recall_curve = np.logical_or.accumulate(
                (sample_cells == neighbour_cells[:, :1])
                | (neighbour_cells == sample_cells[:, :1]),
                axis=1,
            ).mean(axis=0)
            if recall_curve[-1] >= recall:
                return int(np.argmax(recall_curve >= recall)) + 1
            num_probes *= 2

    def _multi_sequence(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Enumerate the nearest cells with the multi-sequence algorithm.

        With both codebooks sorted by distance, the next nearest cell is always the first unvisited cell of some row.
        """
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _relative_squared_distances(half, codebook)
            for half, codebook in zip(halves, self.codebooks, strict=True)
        ]
        rows, columns = (
            np.argsort(half_distances, axis=1, kind="stable")[:, :num_cells]
            for half_distances in distances
        )
        row_distances = np.take_along_axis(distances[0], rows, axis=1)
        column_distances = np.pad(
            np.take_along_axis(distances[1], columns, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )
        vector_idx = np.arange(len(vectors))
        next_column = np.zeros_like(rows)
        frontier = row_distances + column_distances[:, :1]
        cells = np.empty((len(vectors), num_cells), np.int32)
        for step in range(num_cells):
            row = frontier.argmin(axis=1)
            cells[:, step] = (
                rows[vector_idx, row] * self.side
                + columns[vector_idx, next_column[vector_idx, row]]
            )
            next_column[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_distances[vector_idx, row]
                + column_distances[vector_idx, next_column[vector_idx, row]]
            )
        return cells


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Compute squared distances to the centroids, omitting each point's squared norm as it does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(
    points: np.ndarray, num_clusters: int, num_iterations: int = 12
) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    blocks = np.array_split(points, len(points) // BLOCK_ROWS + 1)
    for _ in range(num_iterations):
        assignments = np.concatenate(
            [
                _relative_squared_distances(block, centroids).argmin(axis=1)
                for block in blocks
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
