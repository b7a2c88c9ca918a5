"""Codebooks for an inverted multi-index (Babenko and Lempitsky, "The Inverted Multi-Index", 2012)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_POINTS_PER_BATCH = 2**12

# K-means stops once an iteration reduces the squared error by less than this fraction.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of a vector. Each centroid pair defines an index cell."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, size: int) -> "Codebooks":
        """Fit up to ``size`` centroids per subspace by running k-means on each half independently."""
        return cls(
            *(_k_means(subvectors, size) for subvectors in _split_subvectors(vectors))
        )

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell ID, which encodes the nearest centroids to its two subvectors."""
        first, second = _split_subvectors(vectors)
        return _assign_clusters(first, self.first) * len(
            self.second
        ) + _assign_clusters(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cell IDs by increasing total distance from their centroids to the ``query`` subvectors.

        Distance is the negative inner product. With both codebooks sorted by distance, the next pair is always
        adjacent to a visited one, so only the frontier needs to be kept in a heap.
        """
        first, second = _split_subvectors(query)
        (rows, row_dists), (columns, col_dists) = _rank_centroids(
            self.first, first
        ), _rank_centroids(self.second, second)
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_dists[row] + col_dists[column + 1], row, column + 1)
                )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _rank_centroids(
    centroids: np.ndarray, subvector: np.ndarray
) -> tuple[list[int], list[float]]:
    distances = -(centroids @ subvector)
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    batches = np.split(points, range(_POINTS_PER_BATCH, len(points), _POINTS_PER_BATCH))
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, size: int) -> np.ndarray:
    # Initialize from distinct points, since duplicate centroids would collapse into a single cluster.
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:size]
    prev_error = np.inf
    while True:
        assignments = _assign_clusters(points, centroids)
        error = ((points - centroids[assignments]) ** 2).sum()
        if not error < prev_error * (1 - _TOLERANCE):
            return centroids
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
        prev_error = error
