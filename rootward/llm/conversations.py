"""Repair the structure of conversations using a secondary sort and streaming processing.

Turns are partitioned by conversation and sorted by turn. A ``mapInPandas`` reads them one by one, keeping the search
state of :mod:`~rootward.llm.role_edits` across Arrow batches. An ordinary conversation is backtracked as soon as it
ends, so its texts are shuffled once and never materialized.

An oversized conversation is never fully loaded into memory. It is range-partitioned evenly across several tasks:

1. Each full chunk is spilled to the shared directory, along with its packed backpointers and its costs for each
   possible start state.
2. The same search, run on those costs alone, resolves the state at each chunk boundary.
3. Each chunk is backtracked independently, in any task.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from math import ceil
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rootward.llm.corpus import coalesce_empty
from rootward.llm.role_edits import (
    BLANK,
    FINAL_MOVES,
    DELETE,
    DUPLICATE,
    EDIT_COSTS,
    END_STATE,
    FAULTS,
    INSERT,
    VALID_ROLE_TRANSITIONS,
    REROLE,
    ROLE_BY_STATE,
    STATES,
    TRUNCATED,
    Transition,
    EditSearch,
    edit_cost,
    following,
    moves_past,
    backtrack,
)
from rootward.llm.workers import Frames, map_frames
from rootward.scale.scratch import checkpoint, checkpoint_observing, union_all
from rootward.scale.skew import skew_join

# Approximate bytes of one conversation that a task buffers, and the per-turn overhead added to the text size.
CHUNK_BYTES, TURN_BYTES = 1024 * 1024, 128

# Target number of chunks per partition of an oversized conversation.
CHUNKS_PER_PART = 64

# Maximum text prefix length in range partition bounds. Bounds affect which task gets a row, never the row order.
_BOUND_CHARACTERS = 256

_FRAME_BYTES = 8 * 1024 * 1024
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_FIGURES = ("gaps", *FAULTS, "illegal", "cost")

# Streamed rows use string turn numbers and no nulls, since pandas loses precision on integer columns with nulls.
_EDITS = (
    "conv_id long, chunk long, step long, edit string, cost long, "
    "turn string, fault string, given_role string, role string, text string"
)
_SPILLS = "conv_id long, chunk long, outcomes array<array<long>>, backpointers array<binary>, turns array<array<string>>"
_ENDS = "conv_id long, chunk long, start int, end int, is_last boolean"
_SUMMARIES = f"conv_id long, {' long, '.join(_FIGURES)} long, audit string, repaired_sha256 string"

Rows = Iterator[tuple]


@dataclass(frozen=True)
class RepairResult:
    """Edits for ``ordinary`` conversations (each contiguous and sorted) and for oversized (``giant``) ones."""

    ordinary: DataFrame
    giant: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per edit. ``chunk`` and ``step`` define the order within a ``conv_id``.

        ``edit`` is K (keep), R (reassign the role), D (delete) or I (insert an empty turn), and ``cost`` is its cost.
        ``turn``, ``fault`` and ``given_role`` describe the input row, and ``role`` and ``text`` the output.
        """
        edits_df = (
            self.ordinary if self.giant is None else self.ordinary.union(self.giant)
        )
        return edits_df.withColumns(
            {
                "turn": F.col("turn").try_cast("long"),
                "fault": F.nullif("fault", F.lit("")),
                "given_role": F.when(F.col("edit") != INSERT, F.col("given_role")),
            }
        )

    def turns(self) -> DataFrame:
        """Return the repaired ``role`` and ``text``. ``chunk`` and ``step`` define the order within a ``conv_id``."""
        return (
            self.edits()
            .where(F.col("edit") != DELETE)
            .select("conv_id", "chunk", "step", "role", "text")
        )

    def summary(self, expected: DataFrame | None = None) -> DataFrame:
        """Return fault counts, total ``cost``, the ``audit`` trail of edits and an output digest per ``conv_id``.

        ``gaps`` counts missing turn numbers between the first and the last. ``blank``, ``duplicate`` and
        ``truncated`` count rows by fault, and ``illegal`` counts invalid role transitions between adjacent turns.
        ``repaired_sha256`` hashes the ``role:text`` lines. SHA-256 cannot be parallelized, so an oversized
        conversation is streamed through a single task, which keeps only the audit trail in memory.

        :param expected: the ``conv_id`` values to report. An id with no turns gets zero counts and an empty audit.
        """
        sorted_dfs = [self.ordinary]
        if self.giant is not None:
            sorted_dfs.append(
                self.giant.repartition("conv_id").sortWithinPartitions(
                    "conv_id", "chunk", "step"
                )
            )
        summary_df = union_all(
            _map_partitions(df.drop("chunk", "step"), _summarise_edits, _SUMMARIES)
            for df in sorted_dfs
        )
        if expected is None:
            return summary_df
        ids_df = expected.select(F.col("conv_id").cast("long")).dropna().distinct()
        defaults = {
            **dict.fromkeys(_FIGURES, 0),
            "audit": "",
            "repaired_sha256": sha256().hexdigest(),
        }
        return ids_df.join(summary_df, "conv_id", "left").fillna(defaults)


def repair_conversations(
    turns: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> RepairResult:
    """Edit each conversation at minimum cost into an optional system turn followed by user/assistant pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Roles are identified by their first letter. A row's
    fault is the first match among ``blank`` (whitespace only), ``duplicate`` (same role and text as an earlier row)
    and ``truncated`` (does not end in ``.``, ``!`` or ``?``). The first two force deletion, and the third raises the
    cost of keeping the row. Ties on cost go to the repair whose audit sorts first. A repair may delete every turn.

    A null role or text is treated as empty, and texts have no length limit. Null turns sort first, and rows with the
    same turn are ordered by role and then text, so a repeated row is a duplicate. Rows with a null ``conv_id`` are
    dropped, other columns are ignored, and empty input produces no edits.

    :param chunk_bytes: conversations larger than this are spilled. It does not affect which edits are made.
    """
    key_cols = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    rows = turns.select(
        *key_cols,
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    rows = rows.dropna(subset="conv_id")
    row_bytes = F.octet_length("text").cast("long") + TURN_BYTES
    num_chunks = F.sum(F.least(row_bytes, F.lit(chunk_bytes))) / chunk_bytes
    sizes_df = rows.groupBy("conv_id").agg(
        F.sum(row_bytes).alias("bytes"), num_chunks.alias("chunks")
    )
    oversized_ids_df, metrics = checkpoint_observing(
        sizes_df.where(F.col("bytes") > chunk_bytes), chunks=F.sum("chunks")
    )
    if not metrics.get("chunks"):
        return RepairResult(_repair_ordinary(rows), None)
    ordinary_df, oversized_df = (
        skew_join(rows, oversized_ids_df.select("conv_id"), "conv_id", how)
        for how in ("left_anti", "left_semi")
    )
    partitioned_df = _assign_parts(
        oversized_df, ceil(metrics["chunks"] / CHUNKS_PER_PART)
    )
    return RepairResult(
        _repair_ordinary(ordinary_df), _repair_oversized(partitioned_df, chunk_bytes)
    )


def _repair_ordinary(rows: DataFrame) -> DataFrame:
    turns_df = rows.withColumn("said_before", F.lit(False))
    return _map_partitions(
        _sort_and_flag_faults(turns_df, ["conv_id"]), _search_and_backtrack, _EDITS
    )


def _assign_parts(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition the rows and add the partition id as ``part``, which is non-decreasing within a conversation.

    Partitions are balanced even when turn numbers are null, repeated or sparse. Only long texts with the same turn,
    role and prefix cannot be split up. The range bounds are sampled, so the result is checkpointed.
    """
    prefix = F.left("text", F.lit(_BOUND_CHARACTERS))
    tiebreaker = F.when(prefix == F.col("text"), F.col("origin")).asc_nulls_last()
    tagged_df = rows.withColumn("origin", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        num_partitions, "conv_id", "turn", "role", prefix, tiebreaker
    )
    return checkpoint(
        partitioned_df.select(*rows.columns, F.spark_partition_id().alias("part"))
    )


def _repair_oversized(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    hashed_df = rows.withColumn("digest", F.sha2("text", 256))
    dedup_keys = ["conv_id", "role", "digest"]
    part_ranges_df = hashed_df.groupBy(*dedup_keys).agg(
        F.min("part").alias("first_part"), F.max("part").alias("last_part")
    )
    hashed_df = skew_join(
        hashed_df,
        checkpoint(part_ranges_df.where("first_part < last_part")),
        dedup_keys,
        "left",
    )
    sorted_df = _sort_and_flag_faults(
        hashed_df.withColumn("said_before", F.expr("part > first_part")),
        ["conv_id", "part"],
    )

    spills_df = checkpoint(
        _map_partitions(
            sorted_df, partial(_search_and_spill, chunk_bytes=chunk_bytes), _SPILLS
        )
    )
    costs_df = spills_df.select("conv_id", "chunk", "outcomes").repartition("conv_id")
    boundaries_df = checkpoint(
        _map_partitions(
            costs_df.sortWithinPartitions("conv_id", "chunk"),
            _resolve_boundary_states,
            _ENDS,
        )
    )
    return _map_partitions(
        spills_df.drop("outcomes").join(boundaries_df, ["conv_id", "chunk"]),
        _backtrack_spills,
        _EDITS,
    )


def _sort_and_flag_faults(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``keys``, ``turn``, ``fault``, ``role`` and ``text``, sorted within partitions.

    Duplicate detection is sort-based, so it can spill to disk.
    """
    occurrence = F.row_number().over(
        Window.partitionBy(*keys, "role", "text").orderBy("turn")
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(F.col("last") == "", BLANK)
        .when(F.col("said_before") | (F.col("occurrence") > 1), DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED)
    )
    annotated_df = (
        rows.repartition(*keys)
        .withColumn("occurrence", occurrence)
        .withColumn("last", last_char)
    )
    sorted_df = annotated_df.sortWithinPartitions(
        *keys, "turn", "role", "text", "occurrence"
    )
    turn = coalesce_empty(F.col("turn").cast("string"))
    return sorted_df.select(
        *keys, turn.alias("turn"), coalesce_empty(fault).alias("fault"), "role", "text"
    )


def _map_partitions(
    rows: DataFrame, func: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply a generator to each partition, preserving its state across input and output Arrow batches."""

    def process_partition(frames: Frames) -> Frames:
        buffer, buffer_size = [], 0
        for row in func(
            row
            for frame in frames
            for row in zip(*(frame[name].tolist() for name in frame))
        ):
            buffer.append(row)
            buffer_size += TURN_BYTES + _count_chars(row[-1])
            if buffer_size >= _FRAME_BYTES:
                yield pd.DataFrame(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield pd.DataFrame(buffer)

    return map_frames(rows, process_partition, schema)


def _count_chars(value: object) -> int:
    """Count the characters in a string or in nested lists of strings, adding a fixed overhead per list.

    Each output schema keeps such values in its last column.
    """
    if isinstance(value, str):
        return len(value)
    return sum(map(_count_chars, value)) + TURN_BYTES if isinstance(value, list) else 0


def _search_and_backtrack(rows: Rows) -> Rows:
    for conv_id, conversation in groupby(rows, itemgetter(0)):
        search, turns = EditSearch(), []
        for _, turn, fault, role, text in conversation:
            search.read(moves_past(role[:1], fault))
            turns.append((turn, fault, role, text))
        search.read(FINAL_MOVES)
        yield from _number_edits(
            conv_id, 0, _reconstruct_edits(turns, search.backpointers, END_STATE)
        )


def _search_and_spill(rows: Rows, chunk_bytes: int) -> Rows:
    for (conv_id, part), part_rows in groupby(rows, itemgetter(0, 1)):
        for chunk_index, (searches, turns) in enumerate(
            _search_chunks(part_rows, chunk_bytes)
        ):
            outcomes = [
                [start, *outcome]
                for start in STATES
                for outcome in searches[start].outcomes()
            ]
            yield conv_id, part << 32 | chunk_index, outcomes, [
                search.backpointers.tobytes() for search in searches
            ], turns


def _search_chunks(
    part_rows: Rows, chunk_bytes: int
) -> Iterator[tuple[list[EditSearch], list]]:
    searches = list(map(EditSearch, STATES))
    turns = []
    size = 0
    for _, _, turn, fault, role, text in part_rows:
        for search in searches:
            search.read(moves_past(role[:1], fault))
        turns.append([turn, fault, role, text])
        size += len(text) + TURN_BYTES
        if size >= chunk_bytes:
            yield searches, turns
            searches = list(map(EditSearch, STATES))
            turns = []
            size = 0
    if turns:
        yield searches, turns


def _resolve_boundary_states(rows: Rows) -> Rows:
    """Yield each chunk's start and end states in the optimal repair. Uses about 12 bytes of memory per chunk."""
    for conv_id, spills in groupby(rows, itemgetter(0)):
        search, chunk_ids = EditSearch(), array("q")
        for _, chunk, outcomes in spills:
            transitions: list[list[Transition]] = [[] for _ in STATES]
            for start, end, cost in outcomes:
                transitions[start].append(Transition("", int(end), int(cost)))
            search.read(tuple(map(tuple, transitions)))
            chunk_ids.append(chunk)
        search.read(FINAL_MOVES)
        states, _ = backtrack(search.backpointers, END_STATE)
        for chunk, start, end in zip(chunk_ids, states, states[1:]):
            yield conv_id, chunk, start, end, chunk == chunk_ids[-1]


def _backtrack_spills(rows: Rows) -> Rows:
    for conv_id, chunk, packed_backpointers, turns, start, end, is_last in rows:
        backpointers = array("H", bytes(packed_backpointers[start]))
        if is_last:
            final_search = EditSearch(end)
            final_search.read(FINAL_MOVES)
            backpointers = backpointers + final_search.backpointers
            end = END_STATE
        yield from _number_edits(
            conv_id, chunk, _reconstruct_edits(turns, backpointers, end)
        )


def _reconstruct_edits(
    turns: Sequence[Sequence[str]], backpointers: Sequence[int], end: int
) -> Rows:
    """Yield the edits on the optimal path to ``end``. A backpointer past the last turn is for the final transition."""
    states, choices = backtrack(backpointers, end)
    for (turn, fault, role, text), state, choice in zip(turns, states, choices):
        transition = moves_past(role[:1], fault)[state][choice]
        edit = transition.audit[-1]
        yield from _generate_insertions(state, transition)
        yield edit, edit_cost(edit, fault), turn, fault, role, (
            ROLE_BY_STATE[transition.state] if edit == REROLE else role
        ), text
    for state in states[len(turns) :]:
        yield from _generate_insertions(state, *FINAL_MOVES[state])


def _generate_insertions(state: int, transition: Transition) -> Rows:
    for _ in range(transition.audit.count(INSERT)):
        state = following(state)
        yield INSERT, EDIT_COSTS[INSERT], "", "", "", ROLE_BY_STATE[state], ""


def _number_edits(conv_id: int, chunk: int, edits: Iterable[tuple]) -> Rows:
    return ((conv_id, chunk, step, *edit) for step, edit in enumerate(edits))


def _summarise_edits(rows: Rows) -> Rows:
    for conv_id, edits in groupby(rows, itemgetter(0)):
        metrics = dict.fromkeys(_FIGURES, 0)
        audit = bytearray()
        digest = sha256()
        prev_turn, prev_initial, separator = "", None, ""
        for _, edit, cost, turn, fault, given_role, role, text in edits:
            audit += edit.encode()
            metrics["cost"] += cost
            if fault:
                metrics[fault] += 1
            if edit != INSERT:
                metrics["gaps"] += (
                    max(int(turn) - int(prev_turn) - 1, 0) if prev_turn else 0
                )
                metrics["illegal"] += (
                    prev_initial is not None
                    and prev_initial + given_role[:1] not in VALID_ROLE_TRANSITIONS
                )
                prev_turn, prev_initial = turn, given_role[:1]
            if edit != DELETE:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        yield conv_id, *metrics.values(), audit.decode(), digest.hexdigest()
