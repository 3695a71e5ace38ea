"""Tests for batch job outputs, reports and idempotency. All input files are synthetic."""

from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rootward.errors import LoopError, WarehouseError
from rootward.jobs import extract, hierarchy, lifecycle, reorganise, totals
from rootward.operators.rollup import rollup
from rootward.operators.traversal import build_paths
from rootward.sources.tables import CHANGES_SCHEMA, COSTCENTERS_SCHEMA
from rootward.sources.warehouse import FINAL, STAGING, Table
from tests.building import change, make_df, postings, write_files
from tests.comparing import collect_row_counts, get_physical_plan
from tests.failing import stopping_after, stopping_before

NODES = [("r", "Root", None), ("a", "A", "r"), ("b", None, "a"), ("c", "C", "r")]


def contents(warehouse):
    return {
        str(table): collect_row_counts(table.read())
        for layer in (STAGING, FINAL)
        for table in warehouse.tables(layer)
    }


def get_partition_files(table, month):
    return {
        file
        for file in table.read().inputFiles()
        if f"month={month}" in urlparse(file).path
    }


@pytest.fixture
def built(spark, warehouse):
    warehouse.nodes.replace(make_df(spark, NODES, COSTCENTERS_SCHEMA))
    hierarchy.rebuild(warehouse)
    return warehouse


def test_bootstrap_and_teardown_are_idempotent(spark, tmp_path, warehouse, caplog):
    warehouse.costs.replace(spark.range(2))
    centers_dir = write_files(
        tmp_path / "centers",
        {"1.csv": "h\nr,Root,\na,A,r\nx,Other,\n", "2.csv": "h\nb,B,a\nbad\n"},
    )
    costs_dir = write_files(
        tmp_path / "costs", {"1.csv": "﻿h\r\n1,2025-01-02,1.5,a,pens"}
    )
    demo_warehouse = lifecycle.bootstrap(
        spark, centers_dir, costs_dir, "r", "demo", str(tmp_path)
    )
    initial_contents = contents(demo_warehouse)
    assert initial_contents["demo_final.bi_hi"] == {
        ("r", "r", None): 1,
        ("a", "r", "a"): 1,
    }
    assert ("2.csv", "refused", 2, 1) in initial_contents[
        "demo_staging.costcenter_files"
    ]
    assert "1 files were refused" in caplog.text
    assert (
        contents(
            lifecycle.bootstrap(
                spark, centers_dir, costs_dir, "r", "demo", str(tmp_path)
            )
        )
        == initial_contents
    )

    dropped_tables = collect_row_counts(lifecycle.teardown(demo_warehouse))
    assert {
        ("staging", "costcenter_raw", 3, False),
        ("final", "cost", 1, False),
    } <= set(dropped_tables)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["centers", "costs"]
    assert lifecycle.teardown(demo_warehouse).isEmpty()
    assert warehouse.costs.read().count() == 2


@pytest.mark.parametrize(
    ("method", "calls"), [("truncate", 1), ("write_version", 2), ("point_at", 4)]
)
def test_interrupted_reload_completes_on_retry(built, tmp_path, method, calls):
    export_dir = write_files(tmp_path, {"new.csv": "h\nn,New,\nm,M,n\n"})
    with stopping_after(Table, method, calls):
        lifecycle.reload_hierarchy(built, export_dir)
    lifecycle.reload_hierarchy(built, export_dir)
    assert built.nodes.read().count() == built.paths.read().count() == 2
    assert collect_row_counts(built.levels.read()) == {
        ("n", "n", None): 1,
        ("m", "n", "m"): 1,
    }


def test_large_paths_table_uses_bucketed_join(spark, no_broadcast, built):
    rollup_df = rollup(
        built.paths.read(), postings(spark, ("b", 2)), {"total": "amount"}
    )
    assert "Bucketed: true" in get_physical_plan(rollup_df)
    assert dict(rollup_df.collect()) == {"r": 2, "a": 2, "b": 2}


def test_stored_tables_are_queryable_with_sql(spark, built):
    built.costs.replace(postings(spark, ("a", 1), ("b", 2), ("c", 4)))
    descendant_total_sql = f"""
        SELECT sum(amount) FROM {built.costs} JOIN {built.paths} center ON center.id = costcenterid
        WHERE array_contains(hierarchy, 'a') AND center.id <> 'a'
    """
    assert spark.sql(descendant_total_sql).collect() == [(2,)]
    ancestors_df = spark.sql(
        f"SELECT id, explode(hierarchy) AS ancestor_id FROM {built.paths} WHERE name = 'C'"
    )
    assert ancestors_df.collect() == [("c", "r"), ("c", "c")]


def test_cycle_leaves_stored_paths_unchanged(spark, built):
    with pytest.raises(LoopError):
        hierarchy.materialize_paths(
            built, make_df(spark, [*NODES, ("a", "A", "b")], COSTCENTERS_SCHEMA)
        )
    assert built.paths.read().count() == len(NODES)


def test_level_table_has_one_level_for_empty_paths(spark, warehouse):
    hierarchy.materialize_paths(warehouse, make_df(spark, [], COSTCENTERS_SCHEMA))
    assert hierarchy.materialize_levels(warehouse, "flat").columns == ["id", "level1"]
    assert warehouse.final("flat").read().isEmpty()


def test_labels_fall_back_to_ids(spark, warehouse):
    labels_df = hierarchy.materialize_labels(
        warehouse, make_df(spark, NODES, COSTCENTERS_SCHEMA)
    )
    assert labels_df.columns == ["id", "label1", "label2", "label3"]
    assert {("b", "Root", "A", "b"), ("c", "Root", "C", None)} <= set(
        collect_row_counts(labels_df)
    )


def test_appends_new_nodes_once_and_reports_rejected_nodes(spark, built):
    parents = {"fits": "r", "deep": "b", "top": None, "chained": "fits", "a": "c"}
    changes_df = make_df(
        spark,
        [
            change(n, "2025-01-01", node, None, parents[node])
            for n, node in enumerate(parents)
        ],
        CHANGES_SCHEMA,
    )
    initial_levels = collect_row_counts(built.levels.read())
    for _ in range(2):
        rejected_df = hierarchy.append_newcomers(built, changes_df).select(
            "id", "reason"
        )
        assert collect_row_counts(built.levels.read()) - initial_levels == {
            ("fits", "r", "fits", None): 1
        }
        assert dict(rejected_df.collect()) == {
            "deep": "too_deep",
            "top": "new_root",
            "chained": "parent_without_path",
        }


def test_merge_handles_late_and_duplicate_change_batches(spark, warehouse):
    reorganise.initialize_hierarchy(
        warehouse, make_df(spark, NODES, COSTCENTERS_SCHEMA)
    )
    newer_batch = [
        change(1, "2025-03-01", "a", deleted=True),
        change(2, "2025-03-01", "c", "C2", "b"),
    ]
    older_batch = [
        change(9, "2025-02-01", "a", "Back", "r"),
        change(3, "2025-02-01", "d", "D", "c"),
    ]
    for batch in (newer_batch, older_batch, newer_batch):
        merged_df = reorganise.merge_changes(
            warehouse, make_df(spark, batch, CHANGES_SCHEMA)
        )
    expected = [
        ("b", None, "a", None),
        ("c", "C2", "b", 2),
        ("d", "D", "c", 3),
        ("r", "Root", None, None),
    ]
    assert sorted(collect_row_counts(merged_df).elements()) == expected


def test_path_refresh_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, either_strategy
):
    nodes_df = make_df(
        spark,
        [*NODES, ("orphan", "O", "d"), ("gone", "G", "r"), ("cut", "C", "gone")],
        COSTCENTERS_SCHEMA,
    )
    hierarchy.materialize_paths(
        warehouse, reorganise.initialize_hierarchy(warehouse, nodes_df)
    )
    rows = [
        ("a", "A", "c"),
        ("c", "Renamed", "r"),
        ("d", "D", None),
        ("gone", None, None, True),
    ]
    changes_df = make_df(
        spark,
        [change(n, "2025-01-01", *row) for n, row in enumerate(rows)],
        CHANGES_SCHEMA,
    )
    states = dict(
        reorganise.refresh_stored_paths(warehouse, changes_df)
        .select("id", "state")
        .collect()
    )
    assert states == {
        "r": "kept",
        "c": "kept",
        "a": "moved",
        "b": "moved",
        "d": "new",
        "orphan": "new",
    }
    assert collect_row_counts(
        reorganise.refresh_stored_paths(warehouse, changes_df).select("state")
    ) == {("kept",): 6}
    assert collect_row_counts(warehouse.paths.read()) == collect_row_counts(
        build_paths(reorganise.merge_changes(warehouse, changes_df).drop("change_id"))
    )


def test_republishing_overwrites_only_selected_month_partitions(spark, built):
    levels_df = built.levels.read()
    table = built.final(extract.EXTRACT_TABLE)
    original_df = postings(
        spark, ("b", 1, "2025-01-31"), ("c", 2, "2025-02-01"), ("r", 3, None)
    )
    extract.publish_extract(built, levels_df, original_df)
    february_files = get_partition_files(table, "2025-02")
    assert february_files and get_partition_files(table, "undated")

    revised_df = postings(spark, ("b", 10, "2025-01-31"), ("c", 20, "2025-02-01"))
    published_df = extract.publish_extract(
        built, levels_df, revised_df, ["2025-01", "undated"]
    )
    assert collect_row_counts(published_df.select("amount", "level2", "level3")) == {
        (10, "a", "b"): 1,
        (2, "c", None): 1,
    }
    assert get_partition_files(table, "2025-02") == february_files
    with pytest.raises(WarehouseError, match="more levels"):
        extract.publish_extract(
            built,
            levels_df.withColumn("level4", F.col("level3")),
            revised_df,
            ["2025-01"],
        )


@pytest.mark.parametrize("stopping", [stopping_before, stopping_after])
def test_interrupted_batch_is_applied_exactly_once(spark, built, stopping):
    totals.initialize_totals(built, postings(spark, ("b", 1)))
    january_df = postings(spark, ("c", 2))
    with stopping(DataFrameWriter, "insertInto"):
        totals.add_batch(built, "january", january_df)
    assert totals.add_batch(built, "february", postings(spark, ("r", 4), ("a", None)))
    assert totals.add_batch(built, "january", january_df) == (
        stopping is stopping_before
    )
    totals_df = built.final(totals.TOTALS_TABLE).read()
    assert set(collect_row_counts(totals_df)) == {
        ("r", 100, 600, 700),
        ("a", 100, 0, 100),
        ("b", 100, 0, 100),
        ("c", 0, 200, 200),
    }
