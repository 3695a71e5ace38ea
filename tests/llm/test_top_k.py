"""Test threshold-based top-k search against brute-force pairwise scoring."""

from random import Random

import numpy as np
import pytest

from rootward.llm import top_k as search
from rootward.scale.scratch import checkpoint
from tests.building import make_df
from tests.llm.texts import documents
from tests.measuring import QueryRun

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


@pytest.fixture(params=["broadcast", "several blocks"])
def either_layout(request, monkeypatch):
    """Run a test once with all queries in one block, and once with several blocks."""
    if request.param == "several blocks":
        monkeypatch.setattr(search, "BLOCK_NUMBERS", 250)


@pytest.mark.parametrize(("lists", "reach"), [(2, 2), (3, 10**8)])
def test_matches_brute_force_with_ties_duplicates_and_invalid_rows(
    spark, either_layout, lists, reach
):
    rng = Random(lists)
    vectors = {
        n: [rng.randint(-reach, reach) for _ in range(7)] if n % 3 else [reach] * 7
        for n in range(300)
    }
    vectors |= {-1: [0] * 7, -2: [], -3: [reach], -4: [1] * 11, -5: [-reach] * 7}
    query_ids = sorted(vectors)[:45]
    edge_case_rows = [
        (None, [9] * 7),
        (-6, None),
        (-7, [9, None]),
        (1, vectors[1]),
        (2, [reach + 1] * 7),
    ]
    df = documents(spark, [*vectors.items(), *edge_case_rows], VECTORS_SCHEMA)
    result_df = search.top_k(
        df.where(f"vec_id <= {query_ids[-1]}"), df, k=4, lists=lists
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == list(brute_force_top_k(vectors, query_ids, 4))


@pytest.mark.parametrize("vectors", [{}, {1: [1, -2], 2: [-3, 1], 3: [-1, -1]}])
def test_returns_all_candidates_when_fewer_than_k(spark, vectors):
    df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    assert sorted(search.top_k(df, df).collect()) == list(
        brute_force_top_k(vectors, vectors, 10)
    )


def test_distinguishes_scores_beyond_floating_point_precision(spark):
    rng = Random(0)
    vectors = {n: [10**8 + rng.randint(-9, 9) for _ in range(6)] for n in range(200)}
    df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    assert sorted(search.top_k(df, df, k=3).collect()) == list(
        brute_force_top_k(vectors, vectors, 3)
    )


def test_task_merges_results_across_batches_with_many_duplicate_vectors(spark):
    num_vectors = 5 * search.CANDIDATES_PER_STEP
    num_queries = search.QUERIES_PER_STEP + 9
    vectors = np.random.default_rng(0).integers(-9, 10, (num_vectors, 8))
    vectors[::3] = 7
    df = make_df(spark, list(enumerate(vectors.tolist()))[::-1], VECTORS_SCHEMA)
    scores = vectors[:num_queries] @ vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    top_ids = np.argsort(-scores, kind="stable")[:, :10]
    expected = [
        (query_id, rank + 1, vec_id, scores[query_id, vec_id])
        for (query_id, rank), vec_id in np.ndenumerate(top_ids)
    ]
    assert (
        sorted(search.top_k(df.where(f"vec_id < {num_queries}"), df).collect())
        == expected
    )


def test_empty_queries_or_candidates_return_no_rows(spark, either_layout):
    df = make_df(spark, [(n, [n, 1]) for n in range(200)], VECTORS_SCHEMA)
    assert (
        search.top_k(df.where("false"), df).collect()
        == search.top_k(df, df.where("false")).collect()
        == []
    )


def test_raises_on_int64_score_overflow(spark):
    df = make_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(Exception, match="may not fit 64 bits"):
        search.top_k(df, df).collect()


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [float("nan")], [1.0, float("-inf")], [None], None, []]
    df = make_df(spark, zip(vectors), "embedding array<float>").select(
        search.quantize("embedding", 1024)
    )
    assert [vector for (vector,) in df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
        [],
    ]


def test_multiple_query_blocks_do_not_shuffle_candidates(spark, monkeypatch):
    def record_shuffle_and_checkpoint(df):
        shuffle_counts.append(QueryRun(df).shuffled_rows())
        return checkpoint(df)

    monkeypatch.setattr(search, "BLOCK_NUMBERS", 20)
    monkeypatch.setattr(search, "checkpoint", record_shuffle_and_checkpoint)
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-99, 99, (5000, 2)).tolist())
    )
    shuffle_counts = []
    df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = search.top_k(df.where("vec_id < 10"), df, 3)
    assert sorted(result_df.collect()) == list(brute_force_top_k(vectors, range(10), 3))
    assert len(shuffle_counts) == 7 and sum(shuffle_counts) < 500
