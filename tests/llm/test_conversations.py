"""Conversation repair against plain Python. All chat turns, the damaged ones too, are made up for the tests."""

from collections import Counter
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from rootward.llm import conversations
from rootward.llm.conversations import repair_conversations
from rootward.llm.role_edits import (
    FINAL_MOVES,
    END_STATE,
    EditSearch,
    moves_past,
    backtrack,
)
from tests.brute_force.tables import group_by_key
from tests.building import make_df, settings
from tests.comparing import get_physical_plan
from tests.llm.plain_repair import (
    find_min_cost_repair,
    classify_faults,
    sort_turns,
    summarize_conversation,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "admin", "User", "", None]
)


def generate_random_turns(conv_id, length):
    rng = Random(conv_id)
    for index in range(length):
        turn = rng.choice(
            [index] * 8 + [index + 2, 2**60 + index, None] if conv_id % 2 else [index]
        )
        text = rng.choice(
            [
                f"Say {index}.",
                f"Ask {index}?\n",
                f"Cut {index}",
                "Again!",
                rng.choice(EDGE_CASE_TEXTS),
            ]
        )
        yield conv_id, turn, rng.choice(ROLES), text


def group_by_conversation(rows):
    return group_by_key(
        (conv_id, tuple(turn)) for conv_id, *turn in rows if conv_id is not None
    )


def test_edit_search_finds_min_cost_repair_for_all_short_conversations():
    turn_templates = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", " "),
    ]
    for sequence in (
        sequence
        for length in range(5)
        for sequence in product(turn_templates, repeat=length)
    ):
        rows = [
            (role, text.format(index)) for index, (role, text) in enumerate(sequence)
        ]
        search = EditSearch()
        steps = [
            moves_past(role[0], fault or "")
            for (role, _), fault in zip(rows, classify_faults(rows))
        ]
        for moves in (*steps, FINAL_MOVES):
            search.read(moves)
        best_path = zip(
            (*steps, FINAL_MOVES), *backtrack(search.backpointers, END_STATE)
        )
        cost, audit, _ = find_min_cost_repair(rows)
        assert (
            "".join(moves[state][choice].audit for moves, state, choice in best_path)
            == audit
        )
        assert search.outcomes() == [(END_STATE, cost)]


def test_edits_record_original_and_repaired_turns(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "assistant", "Hello!"),
        (1, "assistant", "Hello!"),
        (4, None, "Why"),
    ]
    repair = repair_conversations(
        documents(spark, [(7, *turn) for turn in turns], TURNS_SCHEMA)
    )
    assert repair.edits().orderBy("chunk", "step").drop(
        "conv_id", "chunk", "step"
    ).collect() == [
        ("K", 0, 0, None, "system", "system", "Be brief."),
        ("I", 3, None, None, None, "user", ""),
        ("K", 0, 1, None, "assistant", "assistant", "Hello!"),
        ("D", 4, 1, "duplicate", "assistant", "assistant", "Hello!"),
        ("D", 4, 4, "truncated", "", "", "Why"),
    ]
    digest = sha256(b"system:Be brief.\nuser:\nassistant:Hello!").hexdigest()
    assert repair.summary().collect() == [(7, 2, 0, 1, 1, 3, 11, "KIKDD", digest)]


@pytest.mark.parametrize("chunk_bytes", [conversations.CHUNK_BYTES, 700, 1])
def test_edge_cases_match_reference_across_batches_chunks_and_partitions(
    spark, uncoalesced, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(conversations, "CHUNKS_PER_PART", 3 if chunk_bytes > 1 else 400)
    rows = [
        turn
        for conv_id in range(150)
        for turn in generate_random_turns(conv_id, 90 if conv_id < 4 else conv_id % 9)
    ]
    rows += [
        *rows[:40:3],
        (None, 0, "user", "Whose?"),
        (-1, None, None, None),
        (-2, 0, "user", generate_prose(200_000, 0)),
    ]
    turns_by_id = group_by_conversation(rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        repair = repair_conversations(documents(spark, rows, TURNS_SCHEMA), chunk_bytes)
        summary = repair.summary().collect()
        repaired_rows = sorted(repair.turns().collect())
    assert sorted(summary) == sorted(
        (conv_id, *summarize_conversation(turns))
        for conv_id, turns in turns_by_id.items()
    )
    repaired = group_by_key(
        (row.conv_id, (row.role, row.text)) for row in repaired_rows
    )
    assert all(
        tuple(repaired[conv_id]) == find_min_cost_repair(sort_turns(turns))[2]
        for conv_id, turns in turns_by_id.items()
    )


def test_oversized_conversation_is_partitioned_and_spilled_in_bounded_chunks(
    spark, either_strategy
):
    turns_df = make_df(
        spark,
        [*generate_random_turns(0, 20_000), *generate_random_turns(2, 5)],
        TURNS_SCHEMA,
    )
    spilled = repair_conversations(turns_df, chunk_bytes=10_000)
    in_memory = repair_conversations(turns_df, chunk_bytes=10**9)
    chunk_sizes = dict(spilled.giant.groupBy("chunk").count().collect())
    assert (
        len({chunk >> 32 for chunk in chunk_sizes}) >= 4
        and max(chunk_sizes.values()) < 2 * 10_000 / conversations.TURN_BYTES
    )
    assert in_memory.giant is None and sorted(spilled.summary().collect()) == sorted(
        in_memory.summary().collect()
    )


SKEWED_CASES = {
    "no turn numbers": lambda index: (None, ROLES[index % 8], f"Say {index}."),
    "one turn far ahead": lambda index: (
        index or 2**60,
        ROLES[index % 8],
        f"Say {index % 1600}.",
    ),
    "copies of one row": lambda index: (
        5,
        "user",
        "Again!" if index % 9 else "x" * (250 + index // 9) + ".",
    ),
}


@pytest.mark.parametrize("shape", SKEWED_CASES)
def test_skewed_oversized_conversation_is_partitioned_evenly(spark, shape):
    turns_df = make_df(
        spark, [(1, *SKEWED_CASES[shape](index)) for index in range(2000)], TURNS_SCHEMA
    ).repartition(16)
    spilled = repair_conversations(turns_df, chunk_bytes=500)
    in_memory = repair_conversations(turns_df, chunk_bytes=10**9)
    partition_sizes = Counter(
        row.chunk >> 32
        for row in spilled.edits().where("edit <> 'I'").select("chunk").collect()
    )
    assert partition_sizes.total() == 2000 and max(partition_sizes.values()) < 500
    assert (
        in_memory.giant is None
        and spilled.summary().collect() == in_memory.summary().collect()
    )


def test_small_conversations_are_shuffled_once(spark):
    plan = get_physical_plan(
        repair_conversations(
            make_df(spark, generate_random_turns(0, 9), TURNS_SCHEMA)
        ).summary()
    )
    assert plan.count(") Exchange") == 1 and "MapInPandas" in plan


def test_empty_input_returns_no_edits_and_zero_counts_for_expected_ids(spark):
    repair = repair_conversations(documents(spark, [], TURNS_SCHEMA))
    assert repair.edits().collect() == repair.summary().collect() == []
    expected_ids_df = make_df(spark, [(3,), (3,), (None,)], "conv_id long")
    assert repair.summary(expected_ids_df).collect() == [
        (3, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    ]
