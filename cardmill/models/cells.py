"""Partition unit vectors into balanced cells and rank the cells by distance to a vector.

Up to 4,096 centroids are fitted by k-means on a sample of 64 vectors per centroid. An oversized
cluster is split into several cells, and its vectors are distributed across them by a salt.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.vectors import as_matrix, row_chunks

POINTS_PER_CELL = 512

_MAX_CENTROIDS = 4_096
_SAMPLES_PER_CENTROID = 64
_LLOYD_ITERATIONS = 8


def sample(
    points: DataFrame, num_points: int, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample about ``sample_size`` points deterministically, regardless of partitioning."""
    return points.filter(
        F.pmod(F.xxhash64("id", F.lit(sample_size), F.lit(seed)), F.lit(num_points))
        < sample_size
    )


@dataclass(frozen=True)
class Cells:
    """Centroids and their cell counts. The cells of each centroid are numbered consecutively."""

    centres: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, num_points: int, points_per_cell: int) -> "Cells":
        """Fit cells to ``(id, unit)`` rows, each holding up to about ``2 * points_per_cell``."""
        num_centroids = min(math.ceil(num_points / points_per_cell), _MAX_CENTROIDS)
        sampled = (
            sample(points, num_points, num_centroids * _SAMPLES_PER_CENTROID, seed=1)
            .toArrow()
            .sort_by("id")
        )
        vectors = as_matrix(sampled["unit"]).astype(float)
        centroids = np.random.default_rng(0).choice(
            vectors, num_centroids, replace=False
        )
        for _ in range(_LLOYD_ITERATIONS):
            labels = _find_nearest_centroids(vectors, centroids)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        cluster_sizes = (
            np.bincount(
                _find_nearest_centroids(vectors, centroids), minlength=len(centroids)
            )
            * num_points
            // len(vectors)
        )
        return cls(centroids, cluster_sizes // (2 * points_per_cell) + 1)

    def __len__(self) -> int:
        return int(self.counts.sum())

    def ranked(
        self, vectors: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all cells ranked per vector, home cell first, and their distance gaps to it."""
        cell_to_centroid = np.repeat(np.arange(len(self.counts)), self.counts)
        distances = _centroid_distances(vectors, self.centres)[:, cell_to_centroid]
        order = distances.argsort(axis=1, kind="stable")
        first_cell = cell_to_centroid.searchsorted(cell_to_centroid)[order]
        cell_count = self.counts[cell_to_centroid][order]
        distances = np.take_along_axis(distances, order, 1)
        return (
            first_cell + (order + salts[:, None]) % cell_count,
            distances - distances[:, :1],
        )


def _centroid_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return half the squared distance to each centroid, minus a per-vector constant."""
    return (centroids**2).sum(axis=1) / 2 - vectors @ centroids.T


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = row_chunks(len(vectors), len(centroids))
    return np.concatenate(
        [
            _centroid_distances(vectors[chunk], centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )
