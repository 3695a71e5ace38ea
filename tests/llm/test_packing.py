"""Test packing plans against their length histograms, and packed sequences against their source documents."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rootward.llm import recipe
from rootward.llm.packing import assemble_sequences, pack_documents
from rootward.llm.packing_plan import (
    enumerate_exact_fits,
    plan_sequences,
    solve_repeat_counts,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
)

COUNTS_STRATEGY = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 500, 10**11]), min_size=1, max_size=40
)
HISTOGRAMS_STRATEGY = COUNTS_STRATEGY.map(lambda counts: np.array([0, *counts]))


@settings(deadline=None, database=None, derandomize=True)
@given(HISTOGRAMS_STRATEGY)
def test_plan_allocates_one_slot_per_chunk(histogram):
    slot_counts = np.zeros_like(histogram)
    for runs, repeats in plan_sequences(histogram):
        assert (
            repeats > 0 < sum(length * count for length, count in runs) < len(histogram)
        )
        for length, count in runs:
            slot_counts[length] += count * repeats
    assert slot_counts.tolist() == histogram.tolist()


@settings(deadline=None, database=None, derandomize=True)
@given(HISTOGRAMS_STRATEGY)
def test_repeat_counts_are_nonnegative_least_squares_optimum(histogram):
    combinations = enumerate_exact_fits(histogram)
    assert np.all(combinations.sum(axis=1) == len(histogram) - 1)
    matrix = (combinations == np.arange(1, len(histogram))[:, None, None]).sum(axis=2)
    repeats = solve_repeat_counts(combinations, histogram)
    gradient = matrix.T @ (histogram[1:] - matrix @ repeats) / max(histogram.max(), 1)
    assert (
        np.all(repeats >= 0)
        and np.all(gradient < 1e-7)
        and np.all(gradient[repeats > 0] > -1e-7)
    )


def test_realistic_histogram_packs_with_minimal_padding():
    lengths = (
        np.random.default_rng(0).lognormal(5.2, 0.9, 100_000).astype(int) % 256 + 1
    )
    num_sequences = sum(
        pattern.repeats for pattern in plan_sequences(np.bincount(lengths))
    )
    assert lengths.sum() / (256 * num_sequences) > 0.999


def test_sequences_contain_every_token_exactly_once(spark, uncoalesced):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(8000, 0),
                " the" * 63,
                *(generate_prose(n % 37, n % 90) for n in range(150)),
            ]
        )
    )
    encoder = recipe.training_encoder()
    reference_tokenizer = Tokenizer.from_str(encoder.definition)
    packed_df = pack_documents(
        documents(spark, with_edge_case_rows(texts)), encoder, window=64
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=70_000, window=64).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    reconstructed = defaultdict(list)
    chunks = sorted(packed_df.collect())
    for chunk in chunks:
        assert chunk.start == len(reconstructed[chunk.doc_id])
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        reconstructed[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed == {
        doc_id: [
            *reference_tokenizer.encode(
                texts[doc_id] or "", add_special_tokens=False
            ).ids,
            0,
        ]
        for doc_id in texts
    }
    assert all(chunk.doc_tokens == len(reconstructed[chunk.doc_id]) for chunk in chunks)
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [70_000] * (
            64 - row.n_tokens
        )
    assert sum(chunk.length for chunk in chunks) > 0.98 * 64 * len(sequences)


def test_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), recipe.training_encoder()).collect() == []
    )
