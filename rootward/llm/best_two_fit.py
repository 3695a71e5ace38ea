"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Sequences are filled one at a time by repeatedly adding the longest piece that fits. The shortest piece is then
replaced by the pair of unpacked pieces that best fills the freed capacity, if that reduces padding.

These choices depend only on the remaining lengths, so the plan is computed from a length histogram, with identical
sequences handled together. The result is the same as packing the whole corpus one piece at a time.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.llm.arrays import to_binary_array, lengths_to_offsets, ranges
from rootward.llm.corpus import select_texts_by_id
from rootward.llm.tokenizing import DocumentEncoder
from rootward.llm.workers import Batches, map_batches, rebatch
from rootward.scale.ranking import with_global_row_number
from rootward.scale.scratch import checkpoint, release

WINDOW = 2048
BATCH_BYTES = 4 * 1024 * 1024

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# A run covers all pieces of one length in a packing pattern: `pieces` per sequence, contiguous from `offset`.
_RUN_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("length", "first_sequence", "sequences", "pieces", "offset")
    ]
)


def pack_whole_documents(
    docs_df: DataFrame, encoder: DocumentEncoder, window: int = WINDOW
) -> DataFrame:
    """Return one row per piece, with the columns of :func:`split_documents` and :func:`assign_pieces_to_sequences`."""
    return assign_pieces_to_sequences(split_documents(docs_df, encoder, window), window)


def split_documents(
    docs_df: DataFrame, encoder: DocumentEncoder, window: int = WINDOW
) -> DataFrame:
    """Tokenize each ``text`` and split documents longer than the window into a leading piece followed by full windows.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` offset in the document, ``length``, and
    ``ids`` as little-endian uint32 values. A null or empty text yields one piece holding only the end-of-document
    token. Text length is unlimited. Rows with a null ``doc_id`` are dropped, duplicate ids are deduplicated by keeping
    the smallest text, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token.")
    return map_batches(
        select_texts_by_id(docs_df),
        partial(_split, encoder=encoder, window=window),
        _PIECES_SCHEMA,
    )


def assign_pieces_to_sequences(pieces_df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` to each piece. Pieces within a sequence are contiguous.

    Pieces are keyed by ``doc_id`` and ``piece``, which also break ties on ``length``, so the result does not depend
    on partitioning. Other columns pass through. Empty input produces empty output.

    Pieces are shuffled once to sort them by length. Each global row number then maps to a position in the packing plan.
    """
    staged_df = checkpoint(
        pieces_df.drop("sequence_id", "offset").select(
            "length", F.struct("*").alias("given")
        )
    )
    histogram = dict(
        staged_df.groupBy(F.when(F.col("length").between(1, window), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {window}."
        )
    sorted_df = with_global_row_number(
        staged_df, "position", ["length", "given.doc_id", "given.piece"]
    ).drop("length")
    release(staged_df)
    assign_fn = partial(
        _assign_positions,
        runs=np.sort(np.fromiter(_generate_runs(histogram, window), _RUN_DTYPE)),
    )
    schema = (
        f"{sorted_df.select('given').schema.toDDL()}, sequence_id long, offset long"
    )
    return map_batches(sorted_df, assign_fn, schema).select(
        "given.*", "sequence_id", "offset"
    )


def generate_packing_patterns(
    histogram: Mapping[int, int], window: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) and the number of consecutive sequences that use it.

    A pattern repeats until too few pieces of one of its lengths remain, so the window size bounds the number of
    patterns regardless of the piece counts.
    """
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        greedy_pattern = _fill_greedily(remaining, lengths, window)
        pattern = _refine_with_best_pair(greedy_pattern, remaining, lengths, window)
        # The last repeat still needs the piece that the greedy pass selects and the refinement swaps out.
        required = pattern | greedy_pattern
        repeats = 1 + min(
            (remaining[length] - required[length]) // count
            for length, count in pattern.items()
        )
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)


def _fill_greedily(
    remaining: Counter[int], lengths: list[int], capacity: int
) -> Counter[int]:
    pattern, index = Counter(), len(lengths)
    while index := bisect_right(lengths, capacity, hi=index):
        index -= 1
        length = lengths[index]
        pattern[length] = min(remaining[length], capacity // length)
        capacity -= length * pattern[length]
    return pattern


def _refine_with_best_pair(
    pattern: Counter[int], remaining: Counter[int], lengths: list[int], window: int
) -> Counter[int]:
    """Replace the shortest piece with the best-fitting pair if that reduces padding.

    Single-piece patterns are unchanged, since that piece must be packed somewhere. No remaining piece fits the unused
    capacity, so both replacements are shorter than the piece they replace. Ties go to the most balanced pair, which
    saves the shortest pieces for the smallest gaps.
    """
    shortest = min(pattern)
    capacity = (
        window - sum(length * count for length, count in pattern.items()) + shortest
    )
    if capacity == shortest or pattern.total() == 1:
        return pattern
    best_pair = ()
    low = 0
    high = bisect_right(lengths, shortest - 1) - 1
    while low < high or low == high and remaining[lengths[low]] > 1:
        pair = lengths[low], lengths[high]
        if sum(pair) > capacity:
            high -= 1
        else:
            best_pair = max(pair, best_pair, key=sum)
            low = low + 1
    return (
        pattern - Counter([shortest]) + Counter(best_pair)
        if sum(best_pair) > shortest
        else pattern
    )


def _generate_runs(
    histogram: Mapping[int, int], window: int
) -> Iterator[tuple[int, ...]]:
    sequence_id = 0
    for pattern, repeats in generate_packing_patterns(histogram, window):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, sequence_id, repeats, count, offset
            offset += length * count
        sequence_id += repeats


def _assign_positions(batches: Batches, runs: np.ndarray) -> Batches:
    """Map each piece's global row number to a sequence id and offset.

    Runs and pieces are both sorted by length, so each run covers a contiguous range of row numbers.
    """
    run_starts = 1 + lengths_to_offsets(runs["sequences"] * runs["pieces"])
    for batch in batches:
        positions = batch["position"].to_numpy()
        run_indices = np.searchsorted(run_starts, positions, "right") - 1
        run = runs[run_indices]
        sequence_index, rank = np.divmod(
            positions - run_starts[run_indices], run["pieces"]
        )
        columns = {
            "sequence_id": run["first_sequence"] + sequence_index,
            "offset": run["offset"] + rank * run["length"],
        }
        yield pa.record_batch({"given": batch["given"], **columns})


def _split(batches: Batches, encoder: DocumentEncoder, window: int) -> Batches:
    for batch in rebatch(batches, "text", BATCH_BYTES):
        token_ids, doc_offsets = encoder.encode(batch["text"])
        full_windows, remainder = np.divmod(np.diff(doc_offsets) - 1, window)
        doc_index = np.repeat(np.arange(len(batch)), full_windows + 1)
        piece_index = ranges(0, full_windows + 1)
        lengths = np.where(piece_index == 0, remainder[doc_index] + 1, window)
        piece_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_index],
                "length": lengths,
                "ids": to_binary_array(token_ids, piece_offsets),
            }
        )
