"""Tests for distributed aggregation of the votes that select an orphan's parent."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from rootward.models import orphans
from rootward.scale import sizes
from tests.building import make_df
from tests.comparing import assert_rows_equal


def test_term_counts_are_balanced_across_partitions_despite_hot_key(spark, monkeypatch):
    monkeypatch.setattr(sizes, "BYTES_PER_PARTITION", 32 * 1024)
    texts = [(str(i) if i % 2 else "busy", f"rent {i}", False) for i in range(8000)]
    counts_df = orphans._term_counts(
        make_df(spark, texts, "id string, text string, is_name boolean")
    )
    weight_by_id_and_term = Counter()
    weight_by_partition = Counter()
    for row in counts_df.withColumn("task", F.spark_partition_id()).collect():
        weight_by_id_and_term[row.id, row.term] += row.weight
        weight_by_partition[row.task] += row.weight
    assert weight_by_id_and_term == Counter((node, "rent") for node, *_ in texts)
    assert max(weight_by_partition.values()) < len(texts) / 8


def test_partitioned_majority_vote_matches_brute_force(spark):
    rng, votes, expected = Random(0), [], []
    for voter in range(200):
        weights = Counter()
        for _ in range(rng.randint(1, 12)):
            node_id, weight = "".join(
                rng.choices("aaaabc", k=rng.randint(1, 7))
            ), rng.randint(1, 4)
            path = [node_id[:length] for length in range(1, len(node_id) + 1)]
            votes.append((voter, path, weight))
            weights.update(dict.fromkeys(path, weight))
        roots = [(weight, node) for node, weight in weights.items() if len(node) == 1]
        total = 1 + sum(weight for weight, _ in roots)
        majority_node = max(
            (node for node in weights if 2 * weights[node] > total),
            key=len,
            default=max(roots)[1],
        )
        expected.append(
            (voter, len(majority_node), majority_node, weights[majority_node] / total)
        )
    votes_df = make_df(spark, votes, "voter int, hierarchy array<string>, weight long")
    assert_rows_equal(
        orphans._deepest_majority_node(votes_df, "voter", doubt=1, tasks=5), expected
    )
