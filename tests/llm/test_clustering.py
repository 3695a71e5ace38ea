"""Tests for the Ptolemaic lower bounds, and for clustering against a pure-Python k-means reference."""

from hashlib import sha256
from math import floor

import numpy as np
import pytest

from rootward.llm import queries
from rootward.llm.clustering import cluster_vectors
from rootward.llm.corpus import read_corpus
from rootward.llm.pivots import PivotIndex
from tests.brute_force.tables import group_by_key
from tests.llm.texts import documents

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_k_means(vectors, k, rounds):
    """Return a mapping from each id to its ``(squared distance, cluster)``, and the final centroids."""
    seed_ids = sorted(
        vectors, key=lambda vec_id: sha256(f"1:{vec_id}".encode()).hexdigest()
    )[:k]
    centroids = [vectors[vec_id] for vec_id in seed_ids]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - y) ** 2 for x, y in zip(vector, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        for cluster, members in group_by_key(
            (find_nearest_centroid(vector)[1], vector) for vector in vectors.values()
        ).items():
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return {
        vec_id: find_nearest_centroid(vector) for vec_id, vector in vectors.items()
    }, centroids


def assert_matches_reference_k_means(result, vectors, k, rounds=3):
    assignments, centroids = reference_k_means(vectors, k, rounds)
    assert sorted(
        result.assignments.select("vec_id", "distance", "cluster").collect()
    ) == sorted((vec_id, *assignment) for vec_id, assignment in assignments.items())
    distances = group_by_key(
        (cluster, distance) for distance, cluster in assignments.values()
    )
    expected = [
        (cluster, centroid, len(distances[cluster]), sum(distances[cluster]))
        for cluster, centroid in enumerate(centroids)
    ]
    assert sorted(result.clusters.collect()) == expected


@pytest.mark.parametrize("dimensions", [1, 2, 64])
@pytest.mark.parametrize(
    ("scale", "spread"), [(0, 2), (1000, 1000), (10**8, 3), (10**8, 10**7)]
)
def test_lower_bounds_hold_under_rounding_and_ties_pick_lowest_cluster_id(
    dimensions, scale, spread
):
    # In one dimension Ptolemy's inequality is tight, so any upward rounding error would violate the bound.
    rng = np.random.default_rng(dimensions)
    centers = rng.integers(-scale, scale + 1, (5, dimensions))
    vectors = centers[rng.integers(0, 5, 3000)] + rng.integers(
        -spread, spread, (3000, dimensions)
    )
    centroids = vectors[[*range(12), 3]]
    pivot_index = PivotIndex.among(vectors[6:99], 8)
    squared_distances = ((vectors - centroids[:, None]) ** 2).sum(axis=2)
    assert (
        pivot_index.lower_bounds(pivot_index.distances(vectors), centroids).astype(
            float
        )
        ** 2
        <= squared_distances
    ).all()
    nearest = pivot_index.nearest(vectors, pivot_index.distances(vectors), centroids)
    assert (nearest.cluster == squared_distances.argmin(axis=0)).all() and (
        nearest.distance == squared_distances.min(axis=0)
    ).all()


def test_prunes_most_distance_computations_on_clustered_data(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (16, 32))[rng.integers(0, 16, 600)] + rng.integers(
        -20, 20, (600, 32)
    )
    vectors = dict(enumerate(points.tolist()))
    result = cluster_vectors(
        documents(spark, vectors.items(), VECTORS_SCHEMA), dimensions=32
    )
    assert_matches_reference_k_means(result, vectors, 16)
    assert np.mean([row.measured for row in result.assignments.collect()]) < 4


@pytest.mark.parametrize(
    ("k", "rounds", "pivots"), [(7, 0, 1), (7, 20, 3), (400, 1, 16)]
)
def test_handles_ties_duplicates_and_invalid_rows(spark, k, rounds, pivots):
    points = [[1, -1]] * 100 + np.random.default_rng(1).integers(
        -4, 3, (200, 2)
    ).tolist()
    vectors = dict(enumerate(points, -20))
    edge_case_rows = [
        (None, [0, 0]),
        (900, None),
        (901, []),
        (902, [1, None]),
        (903, [1, 2, 3]),
        (5, [9, 9]),
        (5, [1, -1]),
    ]
    vectors_df = documents(spark, [*edge_case_rows, *vectors.items()], VECTORS_SCHEMA)
    assert_matches_reference_k_means(
        cluster_vectors(vectors_df, 2, k, rounds, pivots=pivots), vectors, k, rounds
    )


@pytest.mark.parametrize(
    "vectors", [{}, {1: [3, 4]}, dict.fromkeys(range(30), [-3, 4])]
)
def test_handles_empty_input_or_single_distinct_vector(spark, vectors):
    assert_matches_reference_k_means(
        cluster_vectors(documents(spark, vectors.items(), VECTORS_SCHEMA), 2),
        vectors,
        16,
    )


def test_raises_on_int64_distance_overflow(spark):
    with pytest.raises(Exception, match="64 bits"):
        cluster_vectors(documents(spark, [(1, [2**40]), (2, [0])], VECTORS_SCHEMA), 1)


def test_matches_reference_on_sample_embeddings(spark, medium_tables):
    rows = (
        read_corpus(spark, medium_tables, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assignments, centroids = reference_k_means(
        {vec_id: [floor(64 * x) for x in vector] for vec_id, vector in rows}, 16, 3
    )
    distances = group_by_key(
        (cluster, distance) for distance, cluster in assignments.values()
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    inertia = sum(map(sum, distances.values()))
    expected = [
        (vec_id, cluster, distance, sum(distances[cluster]), inertia, digests[cluster])
        for vec_id, (distance, cluster) in assignments.items()
    ]
    assert sorted(
        queries.ptolemaic_clusters(spark, medium_tables).drop("measured").collect()
    ) == sorted(expected)
