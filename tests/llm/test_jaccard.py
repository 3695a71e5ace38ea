"""Test similarity classes and link counts against a brute-force all-pairs comparison."""

from random import Random

import pyarrow as pa
import pytest

from rootward.llm import jaccard
from rootward.llm.components import connected_components
from rootward.llm.minhash import LshBanding, Shingles
from tests.building import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_edge_case_rows,
    words,
)


def brute_force_clusters(texts):
    tokenized = {doc_id: words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        for doc_id, tokens in tokenized.items()
    }
    neighbors = {
        a: {
            b
            for b in shingles
            if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        }
        for a in shingles
    }
    for doc_id in sorted(texts):
        component = neighbors[doc_id]
        while (
            expanded := set().union(*(neighbors[member] for member in component))
        ) != component:
            component = expanded
        yield doc_id, min(component), len(neighbors[doc_id]) - 1, list(
            tokenized.values()
        ).count(tokenized[doc_id])


def mutate_text(text, num_changes, rng):
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = f"new{rng.random()}"
    return " ".join(tokens)


def generate_near_duplicate_corpus():
    """Generate edge cases, exact duplicates, near-duplicates with outliers, a chain, and pairs near the threshold."""
    rng = Random(1)
    base_text = generate_prose(150, "base")
    chain_words = words(generate_prose(400, "road"))
    long_text = generate_prose(6000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "one two",
        "two one",
        long_text,
        mutate_text(long_text, 50, rng),
        base_text.upper(),
        *[base_text] * 25,
    ]
    texts += [mutate_text(base_text, rng.randint(0, 5), rng) for _ in range(45)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)]
    texts += [" ".join(chain_words[330:stop]) for stop in (373, 374, 384)] + [
        generate_prose(60, n) for n in range(9)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


def test_similarity_classes_match_brute_force(spark, monkeypatch, either_strategy):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 12)
    texts = generate_near_duplicate_corpus()
    classes_df = jaccard.compute_similarity_classes(
        documents(spark, with_edge_case_rows(texts))
    )
    assert classes_df.columns == ["doc_id", "class_id", "n_links", "n_copies"]
    assert sorted(classes_df.collect()) == list(brute_force_clusters(texts))


def test_drop_near_duplicates_keeps_lowest_id_per_class(
    spark, monkeypatch, either_strategy
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 3)
    texts = generate_near_duplicate_corpus()
    docs = documents(spark, with_edge_case_rows(texts))
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, class_id, *_ in brute_force_clusters(texts)
        if doc_id == class_id
    ]
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == expected


def test_deduplicating_large_cluster_scales_linearly(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 20)
    verified_count = spark.sparkContext.accumulator(0)
    verify_tile = jaccard._verify_tile

    def verify_tile_spy(tile, **kwargs):
        verified_count.add(len(tile))
        return verify_tile(tile, **kwargs)

    monkeypatch.setattr(jaccard, "_verify_tile", verify_tile_spy)
    rng = Random(2)
    base_text = generate_prose(200, "base")
    rows = [(doc_id, mutate_text(base_text, 1, rng)) for doc_id in range(1000)] + [
        (1000, mutate_text(base_text, 7, rng))
    ]
    assert sorted(
        row.doc_id
        for row in jaccard.drop_near_duplicates(documents(spark, rows)).collect()
    ) == [0, 1000]
    assert len(rows) <= verified_count.value < 5 * len(rows)


@pytest.mark.parametrize("size", [250, 1000])
def test_counting_links_in_dense_cluster_scales_linearly(spark, monkeypatch, size):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", 20)
    compared_count = spark.sparkContext.accumulator(0)

    def with_row_counter(func):
        def wrapper(rows, **kwargs):
            compared_count.add(len(rows))
            return func(rows, **kwargs)

        return wrapper

    for name in ("_core", "_close_to_core", "_verify_tile"):
        monkeypatch.setattr(jaccard, name, with_row_counter(getattr(jaccard, name)))
    rng = Random(3)
    base_text = generate_prose(200, "base")
    cluster = [mutate_text(base_text, 1 + doc_id % 2, rng) for doc_id in range(size)]
    rows = list(enumerate([*cluster, *cluster[:7], mutate_text(base_text, 7, rng)]))
    classes_df = jaccard.compute_similarity_classes(documents(spark, rows)).select(
        "doc_id", "class_id", "n_links"
    )
    assert sorted(classes_df.collect()) == [
        *((doc_id, 0, size + 6) for doc_id in range(size + 7)),
        (size + 7, size + 7, 0),
    ]
    assert size <= compared_count.value < 3 * size


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1])
def test_texts_close_to_same_core_meet_pairwise_threshold(threshold):
    texts = [text or "" for text in generate_near_duplicate_corpus().values()]
    shingles = Shingles.of(pa.array(texts), 5)
    intersection_sizes, union_sizes = shingles.overlaps(slice(None), slice(None))
    cluster_sizes = []
    for core in (*shingles.sets(), shingles.core()):
        (members,) = shingles.close_to(core, threshold).nonzero()
        assert all(
            intersection_sizes[a, b] / union_sizes[a, b] >= threshold
            for a in members
            for b in members
            if a != b
        )
        cluster_sizes.append(len(members))
    assert max(cluster_sizes) > 25


def test_empty_input(spark):
    assert jaccard.compute_similarity_classes(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.99999), (0.5, 0.9), (1, 0.5), (0.01, 0.999)]
)
def test_banding_uses_fewest_bands_for_target_recall(threshold, recall):
    banding = LshBanding.for_recall(threshold, recall)
    assert (
        LshBanding(banding.bands - 1, banding.rows).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_long_chain_forms_one_connected_component(spark):
    chain = Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(51, 50)] * 2
    roots_df = connected_components(make_df(spark, edges, "node long, root long"))
    assert sorted(roots_df.collect()) == [
        *((node, 0) for node in range(1, 40)),
        (51, 50),
    ]
