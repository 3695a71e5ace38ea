"""Exact k-means on integer vectors, using Ptolemaic bounds to prune distance computations.

Vectors are checkpointed once with their pivot distances. Each iteration is a single scan of that table, in which each
task assigns its vectors and emits one partial sum per cluster. Vectors are not shuffled, so skewed cluster sizes are
harmless, and only the centroids and pivots are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.llm.arrays import to_binary_array, get_string_buffers
from rootward.llm.corpus import deduplicate_by_id
from rootward.llm.pivots import NearestCentroids, PivotIndex
from rootward.llm.workers import Batches, map_batches
from rootward.scale.scratch import checkpoint, release

# Number of vectors sampled for pivot selection. Pivots affect only pruning efficiency, never the clustering.
PIVOT_SAMPLE_SIZE = 256

# Limit the batch size so that vector components and distance bounds fit in the CPU cache.
MAX_ELEMENTS_PER_BATCH = 2**17

_CACHE_SCHEMA = "vec_id long, vector binary, to_pivots binary"
_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long, measured int"


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and per-cluster statistics.

    ``assignments`` has one row per ``vec_id``, with its ``cluster``, squared ``distance`` and the number of centroid
    distances computed (``measured``). ``clusters`` has at most k rows: ``cluster``, ``centroid``, ``size`` and
    ``inertia``.
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors_df: DataFrame,
    dimensions: int,
    k: int = 16,
    rounds: int = 3,
    seed: int = 1,
    pivots: int = 16,
) -> ClusteringResult:
    """Run k-means with ``k`` clusters on rows containing a ``vec_id`` and an integer ``vector``.

    Centroids are initialized to the first ``k`` vectors ordered by the SHA-256 of ``<seed>:<vec_id>``. Each iteration
    assigns every vector to its nearest centroid, breaking ties by lowest cluster id, then updates each centroid to the
    floored mean of its vectors. Empty clusters keep their centroid. A final assignment follows the last iteration.

    Rows with a null id, vector or component, or whose vector length differs from ``dimensions``, are dropped.
    Duplicate ids are deduplicated by keeping the smallest vector, and other columns are ignored. With fewer than ``k``
    vectors there are as many clusters as vectors, so empty input yields no clusters. The job fails if components are
    large enough that a distance could overflow 64 bits.
    """
    if min(dimensions, k, pivots) < 1 or rounds < 0:
        raise ValueError(
            "Dimensions, clusters and pivots must be positive, and rounds must not be negative."
        )
    spark = vectors_df.sparkSession
    valid_df = _filter_valid_vectors(vectors_df, dimensions)
    sample_rows = valid_df.orderBy(
        F.sha2(F.concat(F.lit(f"{seed}:"), "vec_id"), 256)
    ).take(max(k, PIVOT_SAMPLE_SIZE))
    sample = np.array([row.vector for row in sample_rows], np.int64).reshape(
        -1, dimensions
    )
    centroids = sample[:k]
    if not sample_rows:
        return _build_clustering_result(
            spark.createDataFrame([], _ASSIGNMENTS_SCHEMA), centroids
        )

    pivot_index = PivotIndex.among(sample, pivots)
    cached_df = checkpoint(
        map_batches(
            valid_df,
            partial(_compute_pivot_distances, pivots=pivot_index),
            _CACHE_SCHEMA,
        )
    )
    for _ in range(rounds):
        previous_centroids = centroids
        centroids = _update_centroids(cached_df, pivot_index, centroids)
        if np.array_equal(previous_centroids, centroids):
            break
    assignments_df = checkpoint(
        map_batches(
            cached_df,
            partial(_assign_clusters, pivots=pivot_index, centroids=centroids),
            _ASSIGNMENTS_SCHEMA,
        )
    )
    release(cached_df)
    return _build_clustering_result(assignments_df, centroids)


def _filter_valid_vectors(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    # The generator blocks predicate pushdown, so a computed vector column is evaluated only once.
    vector = F.explode(F.array(F.col("vector").cast("array<long>"))).alias("vector")
    typed_df = vectors_df.select(F.col("vec_id").cast("long"), vector)
    is_valid = (F.size("vector") == dimensions) & F.forall("vector", F.isnotnull)
    return deduplicate_by_id(typed_df.where(is_valid), "vec_id", "vector")


def _update_centroids(
    cached_df: DataFrame, pivots: PivotIndex, centroids: np.ndarray
) -> np.ndarray:
    """Return the centroids after one iteration. Partial sums are aggregated as decimals to avoid overflow."""
    sum_fn = partial(_sum_clusters, pivots=pivots, centroids=centroids)
    partial_sums_df = map_batches(
        cached_df.drop("vec_id"), sum_fn, "cluster int, size long, sums array<long>"
    )
    exploded_df = partial_sums_df.select(
        "cluster", "size", F.posexplode("sums").alias("dimension", "sum")
    )
    totals_df = exploded_df.groupBy("cluster", "dimension").agg(
        F.sum(F.col("sum").cast("decimal(28,0)")), F.sum("size")
    )
    new_centroids = centroids.copy()
    for cluster, dimension, total, size in totals_df.collect():
        new_centroids[cluster, dimension] = int(total) // size
    return new_centroids


def _build_clustering_result(
    assignments_df: DataFrame, centroids: np.ndarray
) -> ClusteringResult:
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _to_list_array(centroids),
        }
    )
    stats_df = assignments_df.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    clusters_df = assignments_df.sparkSession.createDataFrame(centroid_table).join(
        stats_df, "cluster", "left"
    )
    return ClusteringResult(
        assignments_df, checkpoint(clusters_df.fillna(0).coalesce(1))
    )


def _compute_pivot_distances(batches: Batches, pivots: PivotIndex) -> Batches:
    dimensions = pivots.points.shape[1]
    max_component = isqrt(np.iinfo(np.int64).max // dimensions) // 2
    for batch in _split_batches(batches, dimensions):
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), dimensions)
        if vectors.min() < -max_component or vectors.max() > max_component:
            raise OverflowError(
                f"With components beyond {max_component}, squared distances may not fit 64 bits."
            )
        serialized = {
            "vector": _serialize_matrix(vectors.astype(np.int32)),
            "to_pivots": _serialize_matrix(pivots.distances(vectors)),
        }
        yield pa.record_batch({"vec_id": batch["vec_id"], **serialized})


def _sum_clusters(
    batches: Batches, pivots: PivotIndex, centroids: np.ndarray
) -> Batches:
    sizes = np.zeros(len(centroids), np.int64)
    sums = np.zeros_like(centroids)
    for _, vectors, nearest in _find_nearest_centroids(batches, pivots, centroids):
        order = np.argsort(nearest.cluster)
        clusters, starts, counts = np.unique(
            nearest.cluster[order], return_index=True, return_counts=True
        )
        sizes[clusters] += counts
        sums[clusters] += np.add.reduceat(vectors[order], starts)
    non_empty = np.flatnonzero(sizes)
    yield pa.record_batch(
        {
            "cluster": non_empty.astype(np.int32),
            "size": sizes[non_empty],
            "sums": _to_list_array(sums[non_empty]),
        }
    )


def _assign_clusters(
    batches: Batches, pivots: PivotIndex, centroids: np.ndarray
) -> Batches:
    for batch, _, nearest in _find_nearest_centroids(batches, pivots, centroids):
        yield pa.record_batch({"vec_id": batch["vec_id"], **nearest._asdict()})


def _find_nearest_centroids(
    batches: Batches, pivots: PivotIndex, centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    for batch in _split_batches(batches, sum(centroids.shape)):
        vectors = _deserialize_matrix(batch["vector"], np.int32).astype(np.int64)
        yield batch, vectors, pivots.nearest(
            vectors, _deserialize_matrix(batch["to_pivots"], np.float32), centroids
        )


def _split_batches(batches: Batches, elements_per_row: int) -> Batches:
    batch_size = 1 + MAX_ELEMENTS_PER_BATCH // elements_per_row
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


def _serialize_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row as one binary value, which Parquet and the JVM handle much faster than an array."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _deserialize_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    return get_string_buffers(rows)[0].view(dtype).reshape(len(rows), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
