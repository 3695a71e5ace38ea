"""Substring deduplication by level-wise doubling of word windows (n-grams).

A window can only be a duplicate if both of its halves are, so only the shortest windows are counted exhaustively.
Those that occur more than once are kept, and adjacent pairs of them form the candidates of twice the length, until
no duplicates remain. A longer window's fingerprint is derived from those of its halves, so only the first level
reads the text.

A fingerprint is a key of up to 64 bits plus a bucket id taken from a second hash. The number of buckets scales with
the data, so the collision probability per window does not grow with corpus size.

Windows are shuffled in cells: rows that each pack all windows of one batch for one bucket. Among equal windows in a
batch, only the first is sent to its hash bucket, so even a passage that appears in every document causes no skew.
A batch is split into at most about a thousand cells. With more buckets than that, the shuffle takes multiple stages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.llm.arrays import (
    to_binary_array,
    byte_unshuffle,
    lengths_to_offsets,
    ranges,
    mark_run_starts,
    splitmix64,
    byte_shuffle,
)
from rootward.llm.corpus import select_texts_by_id
from rootward.llm.words import MULTIPLIER, OTHER_MULTIPLIER, WordSpans, window_hashes
from rootward.llm.workers import Batches, map_batches, map_groups, rebatch
from rootward.scale.scratch import (
    checkpoint,
    checkpoint_observing,
    release,
    releasing_shuffles,
)

WINDOW = 20

# Most windows shorter than this repeat by chance, so counting them would prune few candidates.
SHORTEST_WINDOW = 5

# The first level is by far the largest, so it uses shorter keys. A hash collision there only adds a false candidate,
# which a later level drops unless the words around both windows also happen to match.
FIRST_LEVEL_BITS = 48

BATCH_BYTES = 2 * 1024 * 1024
WINDOWS_PER_BUCKET = 600_000
BYTES_PER_WORD = 6

# Maximum cells per batch and maximum tasks per stage. A task that holds several buckets sorts its rows by bucket.
FAN_OUT, MAX_TASKS = 1024, 2**18

_ONCE, _FIRST, _LATER = range(3)
_WINDOW = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("bucket", "<u4"),
        ("occurrence", "u1"),
    ]
)
_CELLS = "route int, windows long, cell binary"
_SPANS = "array<struct<start:long,stop:long>>"


def remove_duplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Duplicates
    are detected on the original input, so the first occurrence of a passage is kept. Words are not normalized.

    Returns one row per document: ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed``, and
    the ``removed`` spans as word offsets ``[start, stop)``. Each word is removed with its trailing whitespace.
    Null text is treated as empty, text shorter than the window is unchanged, and there is no length limit. Rows with
    a null ``doc_id`` are dropped, rows with the same ``doc_id`` are deduplicated to the smallest text, and other
    columns are ignored. Empty input gives an empty result.
    """
    texts = select_texts_by_id(docs)
    # Longer duplicates cover no additional words. If the levels end early, the last is empty and nothing is removed.
    level = next(
        level
        for level in _iter_duplicate_levels(texts, window)
        if level.length == window or not level.windows
    )
    to_spans = partial(_duplicate_spans, length=level.length)
    with releasing_shuffles(texts.sparkSession):
        spans = checkpoint(level.per_route(to_spans, f"doc_id long, removed {_SPANS}"))
    release(level.survivors)
    schema = f"doc_id long, text string, n_words long, n_removed long, removed {_SPANS}"
    return map_batches(texts.join(spans, "doc_id", "left"), _remove_spans, schema)


def count_duplicates_by_length(docs: DataFrame, window: int = WINDOW) -> dict[int, int]:
    """Count the duplicate windows of each length, up to and including the first length that has none."""
    return {
        level.length: level.windows
        for level in _iter_duplicate_levels(select_texts_by_id(docs), window)
    }


def window_lengths(window: int) -> Iterator[int]:
    """Yield an infinite sequence of doubling lengths that includes ``window``. Halves of odd lengths overlap by a word."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    lengths = [window]
    while (half := (lengths[-1] + 1) // 2) >= SHORTEST_WINDOW:
        lengths.append(half)
    yield from reversed(lengths)
    yield from (window << doublings for doublings in count(1))


@dataclass(frozen=True)
class _Partitioning:
    """Assigns windows to consecutively numbered logical partitions (``routes``), each processed as one group."""

    route_of: Callable[[np.ndarray, int], np.ndarray]
    routes: int
    widths: tuple[int, ...]

    @classmethod
    def by(
        cls, partition_func: Callable[[np.ndarray, int], np.ndarray], routes: int
    ) -> _Partitioning:
        """Build a partitioning. ``widths`` is the number of adjacent routes per cell at each shuffle stage, ending in 1."""
        widths = (1,)
        while widths[0] * FAN_OUT < routes:
            widths = widths[0] * FAN_OUT, *widths
        return cls(partition_func, routes, widths)

    def pack(self, windows: np.ndarray) -> pa.Table:
        return self._cells(windows, self.widths[0])

    def apply(
        self,
        cells: DataFrame,
        tasks: int,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each route's cells. Round-robin assignment balances tasks better than hash partitioning."""
        tasks = min(tasks, MAX_TASKS)
        for width, next_width in pairwise(self.widths):
            salted_route = F.col("route").cast("long") * width + F.pmod(
                F.xxhash64("cell"), F.lit(width)
            )
            repartitioned = cells.repartitionById(
                tasks, (salted_route * tasks / self.routes).cast("int")
            )
            cells = map_batches(
                repartitioned.sortWithinPartitions("route"),
                partial(self._split, width=next_width),
                _CELLS,
            )
        return map_groups(
            cells.repartitionById(tasks, "route"), ["route"], func, schema
        )

    def _split(self, batches: Batches, width: int) -> Batches:
        for cells in rebatch(batches, "cell", WINDOWS_PER_BUCKET * _WINDOW.itemsize):
            yield from self._cells(_unpack_windows(cells), width).to_batches()

    def _cells(self, windows: np.ndarray, width: int) -> pa.Table:
        return _pack_windows(windows, self.route_of(windows, self.routes) // width)


class _DuplicateWindows(NamedTuple):
    """The duplicate windows of one length, packed into cells by document, and the task count needed to process them."""

    length: int
    survivors: DataFrame
    routing: _Partitioning
    windows: int
    tasks: int

    def per_route(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        return self.routing.apply(self.survivors, self.tasks, func, schema)


def _iter_duplicate_levels(
    texts: DataFrame, window: int
) -> Iterator[_DuplicateWindows]:
    """Yield levels until one has no duplicates. Each checkpoint is released as soon as the next is materialized."""
    lengths, level = window_lengths(window), None
    length = next(lengths)
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_WORD
    buckets = _Partitioning.by(_partition_by_hash, _tasks(texts, estimated_words))
    key_bits = 64 if length == window else FIRST_LEVEL_BITS
    candidates = map_batches(
        texts,
        partial(_generate_windows, length=length, buckets=buckets, key_bits=key_bits),
        _CELLS,
    )
    for next_length in lengths:
        doc_partitioning = _Partitioning.by(_partition_by_document, buckets.routes)
        duplicates = buckets.apply(
            candidates,
            buckets.routes,
            partial(_filter_duplicate_windows, documents=doc_partitioning),
            _CELLS,
        )
        with releasing_shuffles(texts.sparkSession):
            checkpointed, metrics = checkpoint_observing(
                duplicates, windows=F.sum("windows")
            )
        if level:
            release(level.survivors)
        num_windows = metrics.get("windows") or 0
        yield (
            level := _DuplicateWindows(
                length,
                checkpointed,
                doc_partitioning,
                num_windows,
                _tasks(texts, num_windows),
            )
        )
        if not num_windows:
            return
        buckets = _Partitioning.by(_partition_by_hash, level.tasks)
        candidates = level.per_route(
            partial(_extend_windows, by=next_length - length, buckets=buckets), _CELLS
        )
        length = next_length


def _tasks(texts: DataFrame, windows: int) -> int:
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        windows // WINDOWS_PER_BUCKET,
    )


def _partition_by_document(windows: np.ndarray, routes: int) -> np.ndarray:
    return splitmix64(windows["doc_id"]) % routes


def _partition_by_hash(windows: np.ndarray, routes: int) -> np.ndarray:
    """Partition by hash bucket. Windows already marked as later occurrences are partitioned by document to avoid skew."""
    route_ids = windows["bucket"].copy()
    later_indices = np.flatnonzero(windows["occurrence"] == _LATER)
    route_ids[later_indices] = _partition_by_document(
        windows.take(later_indices), routes
    )
    return route_ids


def _generate_windows(
    batches: Batches, length: int, buckets: _Partitioning, key_bits: int
) -> Batches:
    for docs in rebatch(batches, "text", BATCH_BYTES):
        words = WordSpans.of(docs["text"])
        hashes = words.hashes()
        window_counts = np.maximum(words.counts - length + 1, 0)
        positions = ranges(words.firsts[:-1], window_counts)
        windows = np.zeros(len(positions), _WINDOW)
        windows["doc_id"], windows["start"] = np.repeat(
            docs["doc_id"].to_numpy(), window_counts
        ), ranges(0, window_counts)
        windows["key"] = window_hashes(hashes, length).take(positions) >> 64 - key_bits
        windows["bucket"] = (
            window_hashes(hashes, length, OTHER_MULTIPLIER).take(positions)
            % buckets.routes
        )
        yield from _pack_into_buckets(windows, buckets).to_batches()


def _extend_windows(cells: pa.Table, by: int, buckets: _Partitioning) -> pa.Table:
    """Build the next level's candidates by pairing duplicate windows that start ``by`` words apart."""
    halves = _sort_by_position(_unpack_windows(cells))
    positions = np.cumsum(mark_run_starts(halves["doc_id"])) << 32 | halves["start"]
    right_indices = np.searchsorted(positions, positions + by)
    matched_indices = np.flatnonzero(
        np.append(positions, -1)[right_indices] == positions + by
    )
    windows = halves.take(matched_indices)
    right_halves = halves.take(right_indices[matched_indices])
    bucket_pair_hash = splitmix64(
        windows["bucket"].astype(np.uint64) << 32 | right_halves["bucket"]
    )
    windows["bucket"] = (
        splitmix64(
            right_halves["key"] * OTHER_MULTIPLIER + windows["key"] ^ bucket_pair_hash
        )
        % buckets.routes
    )
    windows["key"] = splitmix64(
        windows["key"] * MULTIPLIER + right_halves["key"] + bucket_pair_hash
    )
    windows["occurrence"] = _ONCE
    return _pack_into_buckets(windows, buckets)


def _pack_into_buckets(windows: np.ndarray, buckets: _Partitioning) -> pa.Table:
    _mark_occurrences(windows)
    return buckets.pack(windows)


def _filter_duplicate_windows(cells: pa.Table, documents: _Partitioning) -> pa.Table:
    windows = _unpack_windows(cells)
    _mark_occurrences(windows)
    return documents.pack(windows.compress(windows["occurrence"] != _ONCE))


def _mark_occurrences(windows: np.ndarray) -> None:
    """Mark the first and later occurrences of equal windows in place. Existing marks are never downgraded."""
    # Prefilter with a cheap sort on the key, with the index packed into its low bits, so few windows need a lexsort.
    index_bits = len(windows).bit_length()
    packed_keys = np.sort(
        windows["key"] >> index_bits << index_bits
        | np.arange(len(windows), dtype=np.uint64)
    )
    is_run_start = mark_run_starts(packed_keys >> index_bits)
    candidate_indices = (
        packed_keys[~(is_run_start & np.roll(is_run_start, -1))] & (2**index_bits - 1)
    ).view(np.int64)
    candidates = windows.take(candidate_indices)
    order = np.lexsort(
        (
            candidates["start"],
            candidates["doc_id"],
            candidates["bucket"],
            candidates["key"],
        )
    )
    candidates = candidates.take(order)
    is_first = mark_run_starts(candidates["key"], candidates["bucket"])
    occurrences = np.where(
        is_first, np.where(np.roll(is_first, -1), _ONCE, _FIRST), _LATER
    )
    windows["occurrence"][candidate_indices[order]] = np.maximum(
        candidates["occurrence"], occurrences
    )


def _duplicate_spans(cells: pa.Table, length: int) -> pa.Table:
    """Merge each document's later occurrences into contiguous word spans."""
    windows = _unpack_windows(cells)
    duplicates = _sort_by_position(windows.compress(windows["occurrence"] == _LATER))
    starts = duplicates["start"].astype(np.int64)
    is_span_start = mark_run_starts(duplicates["doc_id"]) | (
        starts - np.roll(starts, 1) > length
    )
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], starts[np.roll(is_span_start, -1)] + length],
        ["start", "stop"],
    )
    doc_ids, counts = np.unique(duplicates["doc_id"][is_span_start], return_counts=True)
    return pa.table(
        {
            "doc_id": doc_ids,
            "removed": pa.ListArray.from_arrays(lengths_to_offsets(counts), spans),
        }
    )


def _remove_spans(batches: Batches) -> Batches:
    for docs in rebatch(batches, "text", BATCH_BYTES):
        words, removed = WordSpans.of(docs["text"]), docs["removed"].fill_null([])
        doc_indices, spans = (
            pc.list_parent_indices(removed).to_numpy(),
            removed.flatten(),
        )
        start, stop = (
            words.firsts[doc_indices] + spans.field(name).to_numpy()
            for name in ("start", "stop")
        )
        start_byte = words.starts[start]
        end_byte = np.minimum(
            np.append(words.starts, len(words.data))[stop],
            words.bounds[doc_indices + 1],
        )
        remaining_data = np.delete(
            words.data, ranges(start_byte, end_byte - start_byte)
        )
        removed_byte_counts = np.bincount(
            doc_indices, end_byte - start_byte, len(docs)
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "text": to_binary_array(
                    remaining_data,
                    words.bounds - lengths_to_offsets(removed_byte_counts),
                ).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.bincount(doc_indices, stop - start, len(docs)).astype(
                    np.int64
                ),
                "removed": removed,
            }
        )


def _sort_by_position(windows: np.ndarray) -> np.ndarray:
    return windows.take(np.lexsort((windows["start"], windows["doc_id"])))


def _pack_windows(windows: np.ndarray, routes: np.ndarray) -> pa.Table:
    routes = routes.astype(np.min_scalar_type(routes.max(initial=0)))
    order = np.argsort(routes, kind="stable")
    windows, routes = windows.take(order), routes.take(order)
    starts = np.flatnonzero(mark_run_starts(routes))
    sizes = np.diff(starts, append=len(routes))
    cells = pa.array(
        (
            byte_shuffle(windows[start : start + size])
            for start, size in zip(starts, sizes)
        ),
        pa.binary(),
    )
    return pa.table(
        {"route": routes[starts].astype(np.int32), "windows": sizes, "cell": cells}
    )


def _unpack_windows(cells: pa.Table | pa.RecordBatch) -> np.ndarray:
    raw_dtype = np.dtype((np.void, _WINDOW.itemsize))
    return np.concatenate(
        [byte_unshuffle(cell, raw_dtype) for cell in cells["cell"].to_pylist()]
    ).view(_WINDOW)
