"""Exact nearest-centroid search using Ptolemaic lower bounds (Hetland, "Ptolemaic indexing").

For a vector x, a centroid c and any two pivots p and s, Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s).

The pivots are fixed, so vector-to-pivot distances are computed once and reused in every iteration. The bounds are
float32 and rounded down. They are only used to prune centroids; the remaining distances use integer arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Computing a bound takes fewer than eight float32 roundings. It is lowered by twice their worst-case total error.
_ROUNDING_TOLERANCE = np.float32(16 * 2.0**-24)


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid, squared distance to it, and number of exact distance computations."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Distinct integer pivot ``points`` and the fixed ``pairs`` of pivot indices used to compute lower bounds."""

    points: np.ndarray
    pairs: tuple[tuple[int, int], ...]

    @classmethod
    def among(cls, sample: np.ndarray, max_pivots: int) -> PivotIndex:
        """Build an index of up to ``max_pivots`` pivots, selected from ``sample`` by farthest-first traversal.

        A bound is tight when one pivot is near the centroid and the other is far away, so the pivots are spread
        across the data and each is paired with the pivot farthest from it.
        """
        indices = [0]
        min_distances = squared_distances(sample, sample[0])
        while len(indices) < max_pivots and min_distances.max() > 0:
            indices.append(int(min_distances.argmax()))
            min_distances = np.minimum(
                min_distances, squared_distances(sample, sample[indices[-1]])
            )
        points = sample[indices]
        farthest = (int(squared_distances(points, point).argmax()) for point in points)
        pairs = {
            (min(pair), max(pair)) for pair in enumerate(farthest) if pair[0] != pair[1]
        }
        return cls(points, tuple(sorted(pairs)))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance from each vector to each pivot, for callers to cache."""
        return np.sqrt(
            [squared_distances(vectors, point) for point in self.points]
        ).T.astype(np.float32)

    def lower_bounds(
        self, cached_dists: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each centroid-to-vector distance, without reading the vectors themselves."""
        vector_dists = np.ascontiguousarray(cached_dists.T)
        centroid_dists = self.distances(centroids).T
        pivot_dists = self.distances(self.points)
        bounds = np.zeros((len(centroids), len(cached_dists)), np.float32)
        for p, s in self.pairs:
            left_term = np.outer(centroid_dists[s] / pivot_dists[p, s], vector_dists[p])
            right_term = np.outer(
                centroid_dists[p] / pivot_dists[p, s], vector_dists[s]
            )
            np.maximum(
                bounds,
                np.abs(left_term - right_term)
                - _ROUNDING_TOLERANCE * (left_term + right_term),
                out=bounds,
            )
        return bounds

    def nearest(
        self, vectors: np.ndarray, cached_dists: np.ndarray, centroids: np.ndarray
    ) -> NearestCentroids:
        """Find each vector's nearest centroid, pruning those whose lower bound exceeds the best distance so far.

        The centroid with the smallest bound is evaluated first. Potential ties are not pruned, so the lowest
        centroid index wins a tie.
        """
        bounds = self.lower_bounds(cached_dists, centroids)
        initial = bounds.argmin(axis=0).astype(np.int32)
        best = NearestCentroids(
            initial.copy(),
            squared_distances(vectors, centroids[initial]),
            np.ones_like(initial),
        )
        for cluster_id, (centroid, bound) in enumerate(zip(centroids, bounds)):
            candidates = np.flatnonzero(
                (np.square(bound, dtype=float) <= best.distance)
                & (initial != cluster_id)
            )
            distance = squared_distances(vectors[candidates], centroid)
            best_distance = best.distance[candidates]
            is_better = (distance < best_distance) | (distance == best_distance) & (
                cluster_id < best.cluster[candidates]
            )
            (
                best.cluster[candidates[is_better]],
                best.distance[candidates[is_better]],
            ) = (cluster_id, distance[is_better])
            best.measured[candidates] += 1
        return best


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return exact squared distances from integer vectors to a single vector, or row-wise to a matching array."""
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)
