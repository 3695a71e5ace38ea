"""Test substring deduplication against a brute-force reference that tracks every window in a set."""

from itertools import islice
from random import Random

import pyarrow as pa
import pytest

from rootward.llm import substrings
from rootward.llm.substrings import (
    remove_duplicate_substrings,
    count_duplicates_by_length,
    window_lengths,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
    words,
)


def brute_force_deduplicate_passages(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        all_words, removed_positions = words(text), set()
        for start in range(len(all_words) - window + 1):
            passage = tuple(all_words[start : start + window])
            removed_positions.update(
                range(start, start + window) if passage in seen else ()
            )
            seen.add(passage)
        retained_words = [
            word
            for position, word in enumerate(all_words)
            if position not in removed_positions
        ]
        yield doc_id, retained_words, len(all_words), len(removed_positions), sorted(
            removed_positions
        )


@pytest.mark.parametrize(("window", "in_hops"), [(20, False), (11, False), (10, True)])
def test_matches_brute_force(spark, uncoalesced, monkeypatch, window, in_hops):
    for name, value in (
        {"WINDOWS_PER_BUCKET": 2000, "FAN_OUT": 3, "MAX_TASKS": 2}.items()
        if in_hops
        else ()
    ):
        monkeypatch.setattr(substrings, name, value)
    rng = Random(window)
    shared_words = words(generate_prose(70, "shared"))
    long_text = generate_prose(30_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "echo " * 60,
        " ".join(shared_words * 2),
        "\t\n".join(shared_words),
        long_text[-2000:],
    ]
    texts += [
        f"{generate_prose(n, n)} {' '.join(shared_words[n : 2 * n + 5])} {generate_prose(n % 3, -n)}"
        for n in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(20)] + [
        " ".join(shared_words).upper()
    ] * 20
    texts = dict(enumerate(texts, -9))
    actual = [
        (
            doc_id,
            words(text),
            n_words,
            n_removed,
            [position for span in removed_spans for position in range(*span)],
        )
        for doc_id, text, n_words, n_removed, removed_spans in remove_duplicate_substrings(
            documents(spark, with_edge_case_rows(texts)), window
        )
        .orderBy("doc_id")
        .collect()
    ]
    assert actual == list(brute_force_deduplicate_passages(texts, window))


def test_preserves_whitespace_in_retained_text(spark):
    rows = remove_duplicate_substrings(
        documents(spark, [(1, " a  b c\n"), (2, "x\n\na b\tc  y\tz")]), window=3
    ).collect()
    assert sorted(row[:2] for row in rows) == [(1, " a  b c\n"), (2, "x\n\ny\tz")]


@pytest.mark.parametrize("rows", [[], [(1, generate_prose(40, 1)), (2, "")]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert (
        sorted(
            row[:2]
            for row in remove_duplicate_substrings(documents(spark, rows)).collect()
        )
        == rows
    )


def test_window_length_doubles_until_no_duplicates_remain(spark):
    passage = generate_prose(30, 1)
    counts_by_length = count_duplicates_by_length(
        documents(spark, [(1, passage), (2, f"{generate_prose(9, 2)} {passage}")])
    )
    assert counts_by_length == {5: 52, 10: 42, 20: 22, 40: 0}
    assert list(islice(window_lengths(50), 5)) == [7, 13, 25, 50, 100]


def test_fan_out_per_batch_is_bounded_at_100_tb_scale():
    num_buckets = 10**14 // substrings.BYTES_PER_WORD // substrings.WINDOWS_PER_BUCKET
    partitioning = substrings._Partitioning.by(
        substrings._partition_by_hash, num_buckets
    )
    batch = pa.record_batch({"doc_id": [1], "text": [generate_prose(100_000, 0)]})
    (cells,) = substrings._generate_windows(iter([batch]), 5, partitioning, 64)
    assert len(partitioning.widths) == 3 and len(cells) <= substrings.FAN_OUT
    for width in partitioning.widths[1:]:
        (cells,) = partitioning._split(iter([cells[:1]]), width)
        assert len(cells) <= substrings.FAN_OUT
