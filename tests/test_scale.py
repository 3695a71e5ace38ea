"""Tests for skew handling and fault tolerance: salting, range partitioning, size checks and scratch space."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from rootward.analytics import requests
from rootward.errors import ConfigurationError
from rootward.operators.rollup import rollup
from rootward.plans import quality
from rootward.plans.inputs import read_costs
from rootward.scale.ranking import with_group_row_number
from rootward.scale.scratch import (
    checkpoint,
    checkpoint_observing,
    release,
    releasing_scratch,
    get_shared_dir,
)
from rootward.scale.sizes import (
    MAX_BROADCAST_ROWS,
    fits_broadcast,
    is_estimated_small,
    materialize_if_needed,
)
from rootward.scale.skew import HotKeys, skew_join
from rootward.sources.tables import read_table
from tests.building import make_df, settings
from tests.comparing import collect_row_counts, get_physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 7 and a sixth have a null key."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 3 > 0, F.col("id") % 1000)
    return checkpoint(
        spark.range(30_000, numPartitions=4).withColumn("key", key.cast("int"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcast, skewed, how):
    lookup_df = make_df(
        spark,
        [(7, "a"), (7, "b"), (11, "c"), (None, "d"), (-1, "e")],
        "key long, label string",
    )
    salted_df = skew_join(skewed, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_row_counts(salted_df) == collect_row_counts(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_balances_partitions(spark, no_broadcast, skewed):
    with settings(spark, NO_COALESCE_CONF):
        joined_df = skew_join(skewed, spark.range(1000).toDF("key"), "key", "left")
        partition_sizes = collect_row_counts(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < 1.7 * partition_sizes.total() / 8


def test_small_lookup_stays_broadcast_under_aqe(spark, skewed):
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "20k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
    }
    with settings(spark, broadcast_conf):
        joined_df = skew_join(
            skewed, make_df(spark, [(7,), (7,), (11,)], "key int").distinct(), "key"
        )
        joined_df.collect()
    assert "SortMergeJoin" not in get_physical_plan(joined_df)


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="unmatched"):
        skew_join(skewed, skewed, "key", "full")


@pytest.mark.parametrize("within", [["key"], []])
def test_ranks_match_window_rank_across_partitions(spark, skewed, within):
    scored_df = skewed.withColumn("score", F.greatest(F.col("id") % 50, F.lit(35)))
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = with_group_row_number(
            scored_df, "rank", [F.desc("score")], within, ties=["score"]
        )
    assert (
        max(
            collect_row_counts(
                spark.read.parquet(*ranked_df.inputFiles()).select("_slice")
            ).values()
        )
        < 7_000
    )
    window_rank = F.rank().over(Window.partitionBy(*within).orderBy(F.desc("score")))
    assert collect_row_counts(ranked_df) == collect_row_counts(
        scored_df.withColumn("rank", window_rank)
    )


def test_duplicate_rows_get_consecutive_row_numbers_across_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_CONF):
        numbered_rows = with_group_row_number(
            skewed.select("key").dropna(), "place", ["key"]
        ).collect()
    assert sorted(numbered_rows) == [
        (key, row_number)
        for row_number, key in enumerate(sorted(row.key for row in numbered_rows), 1)
    ]


def test_detects_all_hot_keys_with_many_shuffle_partitions(spark):
    keys_df = spark.range(7_000_000, numPartitions=2).select(
        (F.col("id") % 1100).alias("key")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert len(HotKeys(keys_df, keys_df.schema)) == 1100


def test_join_is_materialized_before_hot_key_sampling(spark, no_broadcast, skewed):
    salted_df = skew_join(
        skewed.join(skewed.select("id"), "id"), spark.range(9).toDF("key"), "key"
    )
    assert set(salted_df.inputFiles()).isdisjoint(skewed.inputFiles())


def test_requests_filter_paths_before_exploding_postings_to_ancestors(
    spark, no_broadcast, small_tables, monkeypatch
):
    monkeypatch.setattr(requests, "skew_join", lambda df, *args: df.join(*args))
    paths_df = make_df(spark, [("a", ["a"])], "id string, hierarchy array<string>")
    requests_df = read_table(spark, small_tables, "report_requests")
    plan = get_physical_plan(
        requests.compute_request_totals(
            paths_df, read_costs(spark, small_tables), requests_df
        )
    )
    plan_from_scan = plan[plan.index("costs_raw.parquet") :]
    assert (
        plan_from_scan.index("LeftSemi")
        < plan_from_scan.index("Keys [3]: [chain")
        < plan_from_scan.rindex("posexplode(hierarchy")
    )


def test_rollup_prunes_fact_columns_and_aggregates_before_shuffle(
    spark, no_broadcast, small_tables
):
    paths_df = make_df(spark, [("a", ["a"])], "id string, hierarchy array<string>")
    plan = get_physical_plan(
        rollup(paths_df, read_costs(spark, small_tables), {"total": "amount"})
    )
    plan_from_scan = plan[
        plan.index("ReadSchema: struct<amount:decimal(18,2),costcenterid:string>") :
    ]
    assert plan_from_scan.index("partial_sum(amount") < plan_from_scan.index("Exchange")


@pytest.mark.parametrize(
    "report", [quality.suggest_id_repairs, quality.reconcile_costs]
)
def test_postings_are_aggregated_before_hierarchy_join(spark, small_tables, report):
    plan = get_physical_plan(report(spark, small_tables))
    plan_from_scan = plan[plan.index("costs_raw.parquet") :]
    assert plan_from_scan.index("partial_") < plan_from_scan.index("Join")


def test_small_files_with_many_rows_are_not_broadcast(spark):
    many_rows_df = checkpoint(
        spark.range(2 * MAX_BROADCAST_ROWS).select((F.hash("id") % 100).alias("key"))
    )
    assert is_estimated_small(many_rows_df)
    assert not fits_broadcast(many_rows_df)


def test_checkpoint_of_duplicate_rows_is_not_estimated_small(spark):
    assert not is_estimated_small(
        checkpoint(spark.range(3_000_000).select(F.lit("copy" * 25).alias("id")))
    )


def test_only_expensive_plans_are_materialized(skewed):
    filtered_df = skewed.where(F.col("key") > 3)
    assert materialize_if_needed(filtered_df) is filtered_df
    assert set(
        materialize_if_needed(skewed.join(skewed.select("id"), "id")).inputFiles()
    ).isdisjoint(skewed.inputFiles())


def test_checkpoints_are_written_to_shared_dir(spark, skewed):
    shared_dir = urlparse(get_shared_dir(spark)).path
    assert all(
        urlparse(file).path.startswith(shared_dir) for file in skewed.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_checkpoints(spark, skewed):
    with releasing_scratch():
        scoped_files = checkpoint(skewed.limit(3)).inputFiles()
    unscoped_files = checkpoint(skewed.limit(3)).inputFiles()
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert all(
        Path(urlparse(file).path).exists()
        for file in unscoped_files + skewed.inputFiles()
    )


def test_only_checkpoints_can_be_released(spark, skewed):
    checkpoint_df = checkpoint(skewed.limit(3))
    files = checkpoint_df.inputFiles()
    with pytest.raises(KeyError):
        release(spark.read.parquet(*files))
    release(checkpoint_df)
    assert not any(Path(urlparse(file).path).exists() for file in files)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"


def test_task_retries_do_not_duplicate_rows_or_metrics(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    flaky_df = spark.range(500, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    checkpoint_df, metrics = checkpoint_observing(flaky_df, rows=F.count("*"))
    assert metrics == {"rows": 500}
    assert collect_row_counts(checkpoint_df) == Counter((n,) for n in range(500))
