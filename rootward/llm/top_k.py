"""Exact top-k search by inner product, using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

Vector components are assigned round-robin to several lists, so a score is the sum of one partial score per list.

1. Collect the top entries of every local list with their full scores. The k-th best is the cutoff, a lower bound on
   the true k-th best score. The original algorithm treats unseen partial scores as 0 instead, which is unsafe when
   they can be negative.
2. Broadcast the cutoffs. A candidate can only reach its cutoff by scoring at least ``cutoff / lists`` in some list,
   so only entries that meet this threshold are selected.
3. Compute the exact integer scores of the selected entries and rank them.

Phase 2 selects a fraction of all pairs, far too many to shuffle. All lists of a candidate are therefore colocated in
one task, which scores its own entries and emits at most k per query. Queries are broadcast sequentially in blocks of
bounded size, so the search does not shuffle the candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootward.llm.arrays import mark_run_starts
from rootward.llm.corpus import deduplicate_by_id
from rootward.llm.workers import Batches, map_batches
from rootward.scale.scratch import checkpoint, checkpoint_observing, release, union_all

# Approximate number of 64-bit values per query block, which bounds the size of each broadcast.
BLOCK_NUMBERS = 4_000_000

# A task scores this many queries against this many candidates at a time.
QUERIES_PER_STEP, CANDIDATES_PER_STEP = 256, 4096

_ENTRIES = "query_id long, vec_id long, score long"
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, lists: int = 2
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all of them if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``, and self-matches are excluded. Increasing ``lists``
    loosens the pruning threshold but does not change the result.

    Rows with a null id, vector or component are dropped. Rows with the same id are deduplicated to the smallest
    vector, and other columns are ignored. Shorter vectors are zero-padded. If either input is empty, so is the
    result. The job fails if scores could overflow 64 bits.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and the number of lists must be positive.")
    num_values = F.count("*") * (F.max(F.size("vector")) + 2)
    (clean_queries, metrics), clean_candidates = checkpoint_observing(
        _clean_vectors(queries), numbers=num_values
    ), checkpoint(_clean_vectors(candidates))
    num_blocks = (metrics.get("numbers") or 0) // BLOCK_NUMBERS + 1
    results = []
    for block_id in range(num_blocks):
        block = clean_queries.where(
            F.pmod(F.xxhash64("id"), F.lit(num_blocks)) == block_id
        )
        initial_top_k = _broadcast_search(
            block, clean_candidates, partial(_top_k_mask, k=k), k, lists
        )
        cutoffs = initial_top_k.groupBy(F.col("query_id").alias("id")).agg(
            F.min("score").alias("cutoff")
        )
        results.append(
            _broadcast_search(
                block.join(cutoffs, "id"), clean_candidates, _threshold_mask, k, lists
            )
        )
        release(initial_top_k)
    release(clean_candidates)
    return union_all(results).select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    # Filters cannot be pushed below a generator, so explode ensures that a vector expression is evaluated only once.
    vector = F.explode(F.array(F.col("vector").cast("array<long>")))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )
    return deduplicate_by_id(
        rows.where(F.forall("vector", F.isnotnull)), "id", "vector"
    )


def _broadcast_search(
    block: DataFrame,
    candidates: DataFrame,
    mask_func: Callable[[_PartialScores], np.ndarray],
    k: int,
    lists: int,
) -> DataFrame:
    """Broadcast a query block, run :func:`_search_top_k` on each candidate partition, and checkpoint each query's top k."""
    broadcast_queries = block.sparkSession.sparkContext.broadcast(block.toArrow())

    def search_partition(candidate_batches: Batches) -> Batches:
        yield from _search_top_k(
            broadcast_queries.value, candidate_batches, mask_func, k, lists
        ).to_batches()

    ranked = checkpoint(
        _rank_top_k(map_batches(candidates, search_partition, _ENTRIES), k)
    )
    broadcast_queries.destroy()
    return ranked


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


class _VectorBatch:
    """A batch of rows, with the vectors as an int64 matrix (``exact``) and a float32 matrix (``rounded``)."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows, self.ids = rows, rows["id"].to_numpy()
        lengths = rows["vector"].value_lengths().to_numpy()
        self.exact = np.zeros((len(rows), lengths.max()), np.int64)
        self.exact[np.arange(lengths.max()) < lengths[:, None]] = (
            rows["vector"].flatten().to_numpy()
        )
        self.rounded = self.exact.astype(np.float32)

    @classmethod
    def in_steps(
        cls, batches: Iterable[pa.RecordBatch], size: int
    ) -> Iterator[_VectorBatch]:
        return (
            cls(batch.slice(start, size))
            for batch in batches
            for start in range(0, len(batch), size)
        )


class _PartialScores:
    """Partial scores of a query batch against a candidate batch: one matrix per list, accurate to within ``error``."""

    def __init__(self, queries: _VectorBatch, candidates: _VectorBatch, lists: int):
        self.queries = queries
        self.candidates = candidates
        self.lists = lists
        self._width = min(queries.exact.shape[1], candidates.exact.shape[1])
        score_bound = np.abs(queries.rounded).sum(axis=1, dtype=float) * np.abs(
            candidates.rounded
        ).max(initial=0)
        if score_bound.max() >= 2.0**62:
            raise OverflowError("These vectors' inner products may not fit 64 bits.")
        self.error = score_bound * (self._width + 2) * np.finfo(np.float32).eps

    def __iter__(self) -> Iterator[np.ndarray]:
        for list_index in range(self.lists):
            dims = np.arange(list_index, self._width, self.lists)
            yield self.queries.rounded[:, dims] @ self.candidates.rounded[:, dims].T

    def resolve(
        self, query_indices: np.ndarray, candidate_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the exact full scores of the (query, candidate) pairs at the given indices."""
        left = self.queries.exact[:, : self._width]
        right = self.candidates.exact[:, : self._width]
        split_points = range(
            CANDIDATES_PER_STEP, len(query_indices), CANDIDATES_PER_STEP
        )
        chunks = zip(
            np.split(query_indices, split_points),
            np.split(candidate_indices, split_points),
        )
        return np.concatenate(
            [
                np.vecdot(left[query_chunk], right[candidate_chunk])
                for query_chunk, candidate_chunk in chunks
            ]
        )


class _TopKAccumulator:
    """Tracks the running top ``k`` entries for each query in a batch, in descending score order."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self._query_ids, self._k = query_ids, k
        self._scores = np.full((len(query_ids), k), _NO_SCORE)
        self._ids = np.zeros_like(self._scores)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        kth_score = self._scores[query_indices, -1]
        kth_id = self._ids[query_indices, -1]
        is_better = (scores > kth_score) | (scores == kth_score) & (ids < kth_id)
        query_indices = np.append(
            np.arange(self._ids.size) // self._k, query_indices[is_better]
        )
        ids = np.append(self._ids, ids[is_better])
        scores = np.append(self._scores, scores[is_better])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            np.flatnonzero(mark_run_starts(query_indices[order]))[:, None]
            + np.arange(self._k)
        ]
        self._ids, self._scores = ids[top_indices], scores[top_indices]

    def entries(self) -> pa.Table:
        has_score = self._scores != _NO_SCORE
        query_ids = np.repeat(self._query_ids, has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._ids[has_score],
                "score": self._scores[has_score],
            }
        )


def _search_top_k(
    queries: pa.Table,
    candidates: Batches,
    mask_func: Callable[[_PartialScores], np.ndarray],
    k: int,
    lists: int,
) -> pa.Table:
    """Return each query's top ``k`` by exact score among the entries that ``mask_func`` selects from the partial scores."""
    query_batches = _VectorBatch.in_steps(
        queries.combine_chunks().to_batches(), QUERIES_PER_STEP
    )
    batch_accumulators = [
        (query_batch, _TopKAccumulator(query_batch.ids, k))
        for query_batch in query_batches
    ]
    for candidate_batch in _VectorBatch.in_steps(candidates, CANDIDATES_PER_STEP):
        for query_batch, accumulator in batch_accumulators:
            scores = _PartialScores(query_batch, candidate_batch, lists)
            rows, columns = np.divmod(
                np.flatnonzero(mask_func(scores)), len(candidate_batch.ids)
            )
            is_not_self = query_batch.ids[rows] != candidate_batch.ids[columns]
            rows = rows[is_not_self]
            columns = columns[is_not_self]
            accumulator.offer(
                rows, candidate_batch.ids[columns], scores.resolve(rows, columns)
            )
    accumulators = [accumulator for _, accumulator in batch_accumulators] or [
        _TopKAccumulator(np.empty(0, np.int64), k)
    ]
    return pa.concat_tables(accumulator.entries() for accumulator in accumulators)


def _top_k_mask(scores: _PartialScores, k: int) -> np.ndarray:
    """Select the top ``k`` entries of every list, plus one to allow for a self-match. Ties are broken arbitrarily."""
    mask = np.zeros((len(scores.queries.ids), len(scores.candidates.ids)), bool)
    depth = min(k + 1, mask.shape[1])
    for partial_scores in scores:
        np.put_along_axis(
            mask, np.argpartition(partial_scores, -depth)[:, -depth:], True, axis=1
        )
    return mask


def _threshold_mask(scores: _PartialScores) -> np.ndarray:
    """Select entries that reach ``cutoff / lists`` in any list. The threshold is lowered to cover all rounding errors."""
    per_list_cutoff = scores.queries.rows["cutoff"].to_numpy() / scores.lists
    threshold = np.nextafter(
        (per_list_cutoff - scores.error).astype(np.float32), -np.inf
    )[:, None]
    return np.any([partial_scores >= threshold for partial_scores in scores], axis=0)
