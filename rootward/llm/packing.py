"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are split into chunks (pieces), and a packing plan is computed from the histogram of chunk lengths. Each chunk
is assigned a slot in the plan by its row number among chunks of that length. Only the histogram reaches the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.llm.arrays import to_binary_array, lengths_to_offsets, ranges
from rootward.llm.corpus import select_texts_by_id
from rootward.llm.packing_plan import PackingPattern, plan_sequences
from rootward.llm.tokenizing import ID_TYPE, DocumentEncoder
from rootward.llm.workers import Batches, map_batches, rebatch
from rootward.scale.ranking import with_group_row_number
from rootward.scale.scratch import checkpoint

WINDOW = 1024
BATCH_BYTES = 4 * 1024 * 1024

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_number",
    "last_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, encoder: DocumentEncoder, window: int = WINDOW
) -> DataFrame:
    """Return one row per chunk, with the columns from :func:`chunk_documents` and :func:`place_pieces`."""
    return place_pieces(chunk_documents(docs, encoder, window), window)


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, window: int = WINDOW
) -> DataFrame:
    """Tokenize each full ``text`` and split it into window-sized chunks plus a remainder. Documents that fit stay whole.

    Returns one row per chunk: ``doc_id``, ``start`` offset in the document, ``length``, the document's ``doc_tokens``,
    and ``ids`` as little-endian uint32. Null or empty text yields one chunk with just the end token. Rows with a null
    ``doc_id`` are dropped, and the rest are deduplicated by id, keeping the minimum text. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token.")
    return map_batches(
        select_texts_by_id(docs),
        partial(_encode_and_chunk, encoder=encoder, window=window),
        _PIECES_SCHEMA,
    )


def place_pieces(chunks_df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``. Chunks within a sequence are contiguous.

    Chunks are keyed by ``doc_id`` and ``start``, which also order chunks of equal ``length``, so the result does not
    depend on partitioning. Other columns pass through. Empty input returns an empty DataFrame.
    """
    chunks_df = checkpoint(chunks_df.drop("sequence_id", "offset"))
    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        chunks_df.groupBy(F.when(F.col("length").between(1, window), F.col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {window}.")
        histogram[length] = count
    # Safe to broadcast: the plan has only a few patterns per length, so the window size bounds this table.
    slots = np.array(list(_slots(plan_sequences(histogram))), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = chunks_df.sparkSession.createDataFrame(
        pa.table(list(slots.T), names=_SLOT_COLUMNS)
    )

    numbered_df = with_group_row_number(
        chunks_df.select("doc_id", "start", "length"),
        "number",
        ["doc_id", "start"],
        ["length"],
    )
    assignments_df = (
        numbered_df.join(F.broadcast(slots), "length")
        .where(F.col("number").between(F.col("first_number"), F.col("last_number")))
        .withColumn("turn", F.col("number") - F.col("first_number"))
        .select(
            "doc_id",
            "start",
            F.expr("first_sequence + turn div per_sequence").alias("sequence_id"),
            F.expr("first_offset + turn % per_sequence * length").alias("offset"),
        )
    )
    return chunks_df.join(assignments_df, ["doc_id", "start"])


def assemble_sequences(
    placed_df: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, chunk ``offsets``, and ``ids`` padded to the window."""
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = placed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    padded_ids = F.call_function(
        "rpad", concatenated_ids, F.lit(window * ID_TYPE.itemsize), padding
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _encode_and_chunk(
    batches: Batches, encoder: DocumentEncoder, window: int
) -> Batches:
    for batch in rebatch(batches, "text", BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        chunk_counts = -(-np.diff(offsets) // window)
        doc_tokens = np.repeat(np.diff(offsets), chunk_counts)
        starts = window * ranges(0, chunk_counts)
        lengths = np.minimum(doc_tokens - starts, window)
        yield pa.record_batch(
            {
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), chunk_counts),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
        )


def _slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row for each run in each pattern, mapping a range of chunk row numbers to positions."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for runs, repeats in plan:
        offset = 0
        for length, count in runs:
            yield length, assigned_counts[length] + 1, assigned_counts[
                length
            ] + count * repeats, count, sequence_id, offset
            assigned_counts[length] += count * repeats
            offset += count * length
        sequence_id += repeats
