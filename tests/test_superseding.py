"""Tests for filtering out any number of superseded rows without shuffling stored rows. All files are synthetic."""

import pytest
from pyspark.sql import functions as F
from rootward.operators.rollup import rollup
from rootward.scale import bloom
from rootward.scale.bloom import BloomFilter, filter_by_keys
from rootward.sources.deltas import DeltaTable
from rootward.sources.warehouse import GRACE_SETTING, Table
from tests.building import make_df, settings, write_files
from tests.measuring import QueryRun

ROW_COUNT = 60_000


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k", GRACE_SETTING: "0"}
    ):
        yield


def write_cost_csv(directory, ids, amount):
    return write_files(
        directory,
        {
            f"{directory.name}.csv": "h\n"
            + "".join(f"{cost_id},,{amount},a,\n" for cost_id in ids)
        },
    )


def run_rollup(warehouse):
    paths_df = make_df(
        warehouse.spark, [("a", ["a"])], "id string, hierarchy array<string>"
    )
    return QueryRun(rollup(paths_df, warehouse.costs.read(), {"total": "amount"}))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, warehouse):
    bloom_filter = BloomFilter(["id"], words=2**13)
    bits = warehouse.final("bits").write_version(
        bloom_filter.build(spark.range(bloom_filter.capacity))
    )
    matches_df = (
        spark.range(10 * bloom_filter.capacity)
        .union(spark.sql("SELECT NULL"))
        .where(bloom_filter.may_hold(bits))
    )
    match_counts = dict(
        matches_df.groupBy(F.col("id") < bloom_filter.capacity).count().collect()
    )
    assert (
        match_counts.keys() == {True, False}
        and match_counts[True] == bloom_filter.capacity
    )
    assert match_counts[False] < 9 * bloom_filter.capacity / 150


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_filter_by_keys_avoids_shuffling_unmatched_rows(spark, monkeypatch, count):
    monkeypatch.setattr(bloom, "MAX_WORDS", 2**10)
    df = spark.range(200_000).select(
        F.col("id").alias("number"), F.nullif("id", F.lit(0)).alias("key")
    )
    run = QueryRun(
        filter_by_keys(
            df, spark.range(count).select(F.nullif("id", F.lit(0)).alias("key"))
        )
    )
    assert sorted(run.rows) == [(number, number) for number in range(1, count)]
    assert run.shuffled_rows() <= 3 * count


@pytest.mark.parametrize("words", [2**12, 2**6])
def test_merge_on_read_shuffles_only_deltas(spark, warehouse, monkeypatch, words):
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    delta_table = DeltaTable.of_latest(warehouse.final("numbers"), ["id"], ["value"])
    delta_table.table.replace(spark.range(500_000).withColumn("value", F.lit(0)))
    (base,), upserted_values = delta_table.table.stored_in(), {}
    for value, ids in enumerate(
        [range(3, 4), range(10_000), range(9999, 10_001), range(500_000, 500_001)], 1
    ):
        delta_table.apply(
            spark.range(ids.start, ids.stop, numPartitions=1).withColumn(
                "value", F.lit(value)
            )
        )
        upserted_values |= dict.fromkeys(ids, value)
        run = QueryRun(delta_table.read().agg(F.count("*"), F.sum("value")))
        assert run.rows == [(max(500_000, ids.stop), sum(upserted_values.values()))]
        assert run.shuffled_rows() < len(upserted_values) + 50
    assert (delta_table.table.stored_in()[0] == base) == (
        words * bloom.MAX_KEYS_PER_WORD > 10_000
    )
