"""Test that rows with hot keys are joined without a shuffle, even when the lookup table is too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rootward.jobs.outline import store_outline
from rootward.scale import skew
from rootward.scale.scratch import checkpoint
from tests.building import make_df, postings, settings
from tests.measuring import QueryRun


@pytest.mark.parametrize(("limit", "most_shuffled"), [("8k", 11_000), ("-1", 36_000)])
def test_skew_join_shuffles_only_rows_with_rare_keys(spark, limit, most_shuffled):
    keys = [*range(5000), *[*range(20)] * 1000, None, -1]
    key_counts = Counter(keys)
    lookup_df = make_df(
        spark,
        [(key, key_counts[key]) for key in (*range(5000), 3, 4000)],
        "key long, times long",
    )
    skewed_df = checkpoint(make_df(spark, zip(keys), "key long"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        run = QueryRun(skew.join_by_frequency(skewed_df, lookup_df, "key", "times"))
    assert Counter(row.key for row in run.rows) == {
        key: key_counts[key] * (1 + (key in (3, 4000))) for key in range(5000)
    }
    assert run.shuffled_rows() < most_shuffled


def test_store_outline_does_not_checkpoint_postings(
    spark, warehouse, no_broadcast, monkeypatch
):
    paths_df = make_df(
        spark,
        [("r", ["r"]), *[("a", ["r", "a"])] * 2],
        "id string, hierarchy array<string>",
    )
    postings_df = postings(
        spark, ("r", 1), ("a", 2), ("a", 4, None, "void"), ("unknown", 8), (None, 16)
    )
    active_postings_df = postings_df.join(
        spark.range(1).select(F.lit("void").alias("id")), "id", "left_anti"
    )
    checkpointed_columns = []
    monkeypatch.setattr(
        skew,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or checkpoint(df),
    )
    outline = store_outline(warehouse, paths_df, active_postings_df)
    assert outline.total_under("r", include_self=True).collect() == [(3, 500)]
    assert "description" not in checkpointed_columns
