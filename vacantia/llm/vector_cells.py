"""Cluster vectors into overlapping cells with spherical k-means. Each step runs locally within a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vacantia.llm.linking import find_local_components

MAX_BLOCK_ENTRIES = 2_000_000
KMEANS_ITERATIONS = 8
NO_CELL = -1
ROUNDING_TOLERANCE = 1e-5

# Recall is checked by brute-force search on a sample of points. A point that misses more than MAX_MISS_RATE of its
# neighbors, plus a tolerance for chance misses, lies in a dense cluster of near-duplicates split across centroids.
TRIAL_SAMPLE_SIZE = 512
MAX_MISS_RATE = 0.03
MISS_COUNT_TOLERANCE = 2


@dataclass(frozen=True)
class Cells:
    """Unit-norm `centroids` and their cell IDs in `labels`. Multiple centroids can map to the same cell."""

    centroids: np.ndarray
    labels: np.ndarray
    probes: int
    min_cosine: float

    @classmethod
    def fit(
        cls, points: np.ndarray, max_cells: int, probes: int, min_cosine: float
    ) -> "Cells":
        """Fit up to `max_cells` cells to shuffled unit-norm `points`, merging cells that separate many neighbors."""
        centroids = spherical_kmeans(points, max_cells)
        assignments = cls(
            centroids, np.arange(len(centroids)), probes, min_cosine
        ).joined_by(points)
        primary = _nearest_centroids(points, centroids)
        should_merge = np.zeros(
            (min(len(points), TRIAL_SAMPLE_SIZE), len(centroids)), bool
        )
        for query_idx, query_cells in enumerate(assignments[: len(should_merge)]):
            neighbors = np.flatnonzero(points @ points[query_idx] >= min_cosine)
            missed = neighbors[
                ~np.isin(
                    assignments[neighbors], query_cells[query_cells != NO_CELL]
                ).any(axis=1)
            ]
            should_merge[query_idx, primary[missed]] = (
                len(missed) > MAX_MISS_RATE * len(neighbors) + MISS_COUNT_TOLERANCE
            )
        query_indices, missed_cells = np.nonzero(should_merge)
        return cls(
            centroids,
            find_local_components(len(centroids), primary[query_indices], missed_cells),
            probes,
            min_cosine,
        )

    def joined_by(self, points: np.ndarray) -> np.ndarray:
        """Return a row of distinct, ascending cell IDs for each unit-norm point, with `NO_CELL` in unused slots.

        Among its `probes` nearest centroids, a point is assigned to those whose boundary is within half the angle
        given by `min_cosine`. The cell containing the midpoint of two neighbors is within that angle of both, so more
        distant cells are not needed.
        """
        n_probes = min(self.probes, len(self.centroids))
        radius = math.sqrt(max(0.0, 1 - self.min_cosine) / 2)
        assignments = []
        for block in _iter_blocks(
            points, max(len(self.centroids), n_probes * points.shape[1])
        ):
            similarities = block @ self.centroids.T
            nearest = np.argpartition(similarities, -n_probes, axis=1)[:, -n_probes:]
            cosines = np.take_along_axis(similarities, nearest, axis=1)
            primary = np.take_along_axis(
                nearest, cosines.argmax(axis=1, keepdims=True), axis=1
            )
            centroid_distances = np.linalg.norm(
                self.centroids[nearest] - self.centroids[primary], axis=2
            )
            within_radius = (
                cosines.max(axis=1, keepdims=True) - cosines
                <= radius * centroid_distances + ROUNDING_TOLERANCE
            )
            cells = np.sort(
                np.where(within_radius, self.labels[nearest], NO_CELL), axis=1
            )
            assignments.append(
                np.where(np.diff(cells, axis=1, prepend=NO_CELL) == 0, NO_CELL, cells)
            )
        return np.concatenate(assignments)

    def compared_share(self, points: np.ndarray) -> float:
        """Return the ratio of within-cell comparisons to all pairs of `points`. It can exceed 1 when cells overlap."""
        assignments = self.joined_by(points)
        return float(
            np.square(
                np.bincount(assignments[assignments != NO_CELL]) / len(points)
            ).sum()
        )


def spherical_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return unit-norm centroids for shuffled unit-norm `points`. An empty cluster keeps its previous centroid."""
    centroids = points[:n_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def normalize_rows(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize each embedding, scaling by its maximum absolute value first to avoid overflow and underflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (block @ centroids.T).argmax(axis=1)
            for block in _iter_blocks(points, len(centroids))
        ]
    )


def _iter_blocks(points: np.ndarray, entries_per_point: int) -> Iterator[np.ndarray]:
    block_size = max(1, MAX_BLOCK_ENTRIES // entries_per_point)
    return (
        points[start : start + block_size]
        for start in range(0, len(points), block_size)
    )
