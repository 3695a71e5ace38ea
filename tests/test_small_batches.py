"""Tests for applying a small, broadcastable batch to a table too large to broadcast, with minimal writes."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rootward.jobs import reorganise, totals
from rootward.scale.sizes import is_estimated_small
from rootward.sources import deltas
from rootward.sources.deltas import DeltaTable
from rootward.sources.tables import (
    CHANGES_SCHEMA,
    COSTCENTERS_SCHEMA,
    COSTS_SCHEMA,
    SCHEMAS,
)
from rootward.sources.warehouse import Table
from rootward.streaming import batches, changes
from rootward.streaming import postings as streams
from rootward.streaming.batches import (
    append_deduplicated,
    read_previous_batches,
    read_parquet_stream,
)
from tests.building import (
    make_arrow_table,
    change,
    make_df,
    make_posting,
    postings,
    settings,
)
from tests.comparing import collect_row_counts, get_physical_plan
from tests.failing import stopping_after

LEAVES = [f"leaf{n}" for n in range(5000)]
PATHS = [
    ("r", None, ["r"]),
    ("g", None, ["r", "g"]),
    *((leaf, None, ["r", leaf]) for leaf in LEAVES),
]
POSTINGS = [make_posting(leaf, 1) for leaf in LEAVES]


@pytest.fixture
def large(spark, warehouse):
    warehouse.paths.replace(
        make_df(spark, PATHS, "id string, name string, hierarchy array<string>")
    )
    nodes = [(node, None, "r" if path[1:] else None) for node, _, path in PATHS]
    reorganise.initialize_hierarchy(
        warehouse, make_df(spark, nodes, COSTCENTERS_SCHEMA)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        yield warehouse


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes a Parquet file to a schema's source directory and returns a stream over it."""
    file_counter = count()

    def add_file(rows, schema=COSTS_SCHEMA):
        source_dir = tmp_path / schema.split()[0]
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, schema), source_dir / f"{next(file_counter)}.parquet"
        )
        return read_parquet_stream(spark, str(source_dir), schema)

    return add_file


def changed_by(table, apply_batch):
    """Apply a batch and return the rows it inserted or updated.

    Asserts that all existing files are kept, few rows are written, and a DataFrame read earlier remains usable.
    """

    def list_data_files():
        return {
            file
            for backing_table in table.stored_in()
            for file in table.spark.table(backing_table).inputFiles()
        }

    before_df = table.read()
    rows_before = collect_row_counts(table.read())
    files_before = list_data_files()
    assert not is_estimated_small(before_df)
    apply_batch()
    rows_after = collect_row_counts(table.read())
    assert (
        files_before < list_data_files()
        and table.spark.read.parquet(*(list_data_files() - files_before)).count() < 9
    )
    assert before_df.count() >= len(LEAVES)
    return set(rows_after - rows_before)


def test_stored_totals_update_incrementally(spark, large):
    totals.initialize_totals(large, make_df(spark, POSTINGS, COSTS_SCHEMA))
    apply_batch = partial(totals.add_batch, large, "one", postings(spark, ("leaf7", 2)))
    assert changed_by(large.final(totals.TOTALS_TABLE), apply_batch) == {
        ("leaf7", 100, 200, 300),
        ("r", 500_000, 200, 500_200),
    }


def test_adjacency_list_and_paths_update_incrementally(spark, large):
    move_df = make_df(
        spark, [change(1, "2025-01-01", "leaf7", None, "g")], CHANGES_SCHEMA
    )
    (state,) = changed_by(
        large.staging(reorganise.CURRENT),
        partial(reorganise.merge_changes, large, move_df),
    )
    assert (state[0], state[4]) == ("leaf7", "g")
    refresh_paths = partial(reorganise.refresh_stored_paths, large, move_df)
    assert changed_by(large.paths, refresh_paths) == {
        ("leaf7", None, ("r", "g", "leaf7"))
    }


@pytest.mark.parametrize(
    ("start", "name", "changed"),
    [
        (streams.keep_subtree_totals, streams.LIVE_TOTALS_TABLE, 2),
        (streams.keep_division_days, streams.DAILY_DIVISION_TOTALS_TABLE, 1),
    ],
)
def test_streaming_totals_update_incrementally(large, feed, start, name, changed):
    start(large, feed(POSTINGS)).awaitTermination()
    rows = changed_by(
        large.final(name),
        lambda: start(large, feed([make_posting("leaf7", 2)])).awaitTermination(),
    )
    assert len(rows) == changed and {"leaf7", 2, 300} <= set(min(rows))


@pytest.mark.parametrize(
    ("start", "name"),
    [
        (streams.enrich, streams.ENRICHED),
        (streams.drop_repeats, streams.DISTINCT_COSTS_TABLE),
    ],
)
def test_streaming_postings_append_incrementally(large, feed, start, name):
    start(large, feed(POSTINGS)).awaitTermination()
    (row,) = changed_by(
        large.final(name),
        lambda: start(large, feed([make_posting("leaf7", 2)])).awaitTermination(),
    )
    assert row[:5] == make_posting("leaf7", 2)


def test_budgets_exceeding_broadcast_threshold_before_first_batch(spark, large, feed):
    plans_df = make_df(
        spark,
        [(n, leaf, 2025, 5) for n, leaf in enumerate(LEAVES)],
        SCHEMAS["cost_plans"],
    )

    def process_batch():
        streams.watch_budgets(
            large, feed([make_posting("leaf7", 3), make_posting("leaf8", 6)]), plans_df
        ).awaitTermination()

    process_batch()
    assert ("leaf7", 2025, 500, 600) in changed_by(
        large.final(streams.BUDGET_USE), process_batch
    )
    alerts = sorted(large.final(streams.ALERTS).read().collect())
    assert alerts == [("leaf7", 2025, 500, 600, 1), ("leaf8", 2025, 500, 600, 0)]


def test_streaming_latest_states_update_incrementally(large, feed):
    def process_batch(rows):
        changes.keep_latest_states(large, feed(rows, CHANGES_SCHEMA)).awaitTermination()

    process_batch([change(n, "2025-01-01", leaf) for n, leaf in enumerate(LEAVES)])
    second_batch = [
        change(7, "2025-01-01", "leaf7"),
        change(-1, "2025-01-02", "leaf7", "New"),
    ]
    (state,) = changed_by(
        large.final(changes.LATEST), partial(process_batch, second_batch)
    )
    assert state[2:] == (-1, "New", None, False, 2)


@pytest.mark.parametrize("writes", [2, 3])
def test_moved_subtree_totals_are_restated_after_mid_batch_failure(large, feed, writes):
    def process_batch(new_postings, new_changes):
        changes.start_restated_totals_stream(
            large, feed(new_postings), feed(new_changes, CHANGES_SCHEMA)
        ).awaitTermination()

    process_batch([*POSTINGS, make_posting("late", 20)], [])
    moves = [("leaf7", None, "g"), ("late", None, "leaf7"), ("leaf8", None, None, True)]
    with stopping_after(DeltaTable, "apply", writes):
        process_batch(
            [make_posting("leaf7", 300)],
            [change(n, "2025-01-01", *move) for n, move in enumerate(moves)],
        )
    process_batch([], [])
    rows = (
        changes.read_restated_totals(large)
        .where(F.col("id").isin("r", "g", "leaf7", "leaf8", "late"))
        .collect()
    )
    expected_g_subtree = {
        ("g", "r", 3, 32_100),
        ("leaf7", "g", 3, 32_100),
        ("late", "leaf7", 1, 2000),
    }
    assert set(rows) == {("r", None, 5001, 531_900), *expected_g_subtree}


@pytest.mark.parametrize(
    ("kind", "size", "value"),
    [(DeltaTable.of_sums, 50_000, 7), (DeltaTable.of_latest, 2, 3)],
)
def test_compaction_preserves_rows_and_batch_names_and_skips_large_base(
    spark, warehouse, monkeypatch, kind, size, value
):
    monkeypatch.setattr(deltas, "MAX_DELTAS", 2)
    delta_table = kind(warehouse.final("numbers"), ["id"], ["value"])
    delta_table.table.replace(spark.range(size).withColumn("value", F.col("id")))
    (base,) = delta_table.table.stored_in()
    applied = [
        delta_table.apply(make_df(spark, [(1, n)], "id long, value long"), str(n))
        for n in (1, 2, 3, 1)
    ]
    assert applied == [True, True, True, False]
    assert sorted(delta_table.read().where("id < 2").collect()) == [(0, 0), (1, value)]
    new_base, new_deltas = delta_table.table.stored_in()
    assert (new_base == base, delta_table.table.batches(new_deltas)) == (
        size > 2,
        {0, 1},
    )


def test_deduplication_prunes_by_month_and_compacts_small_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACTION_INTERVAL", 2)
    table = warehouse.final("seen")
    table.create("id bigint, month string, batch_no bigint", ["month", "batch_no"])
    for batch_id, rows in enumerate(
        [[(1, "a"), (1, "b")], [(2, "b"), (2, "c")], [(1, "a"), (3, "c")]]
    ):
        append_deduplicated(
            table, batch_id, make_df(spark, rows, "id long, month string")
        )
    assert sorted(table.read().collect()) == [
        (1, "a", 1),
        (1, "b", 1),
        (2, "b", 1),
        (2, "c", 1),
        (3, "c", 2),
    ]
    assert set(
        collect_row_counts(read_previous_batches(table, 3, ["a", "c"]).select("month"))
    ) == {("a",), ("c",)}


def test_first_batch_is_written_without_parquet_scan_or_join(
    spark, warehouse, monkeypatch
):
    table = warehouse.final("seen")
    table.create("id bigint, month string, batch_no bigint", ["month", "batch_no"])
    plans = []
    monkeypatch.setattr(
        Table,
        "write_batch",
        lambda self, batch_id, df: plans.append(get_physical_plan(df)),
    )
    append_deduplicated(table, 0, make_df(spark, [(1, "a")], "id long, month string"))
    (plan,) = plans
    assert "Scan parquet" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "first", [[], [(1, "x", "a"), (1, "X", "a"), (None, None, "b")] * 2]
)
def test_edge_case_rows_are_stored_once_when_first_batch_is_replayed(
    spark, warehouse, either_strategy, first
):
    table = warehouse.final("seen")
    schema = "id bigint, text string, month string"
    table.create(f"{schema}, batch_no bigint", ["month", "batch_no"])
    second = [(1, "x", "a"), (1, "x ", "a"), (None, None, "b"), (None, "", "b")]
    for batch_id, rows in [(0, first), (0, first), (1, second)]:
        append_deduplicated(table, batch_id, make_df(spark, rows, schema))
    assert collect_row_counts(table.read()) == {
        (*row, 0 if row in first else 1): 1 for row in first + second
    }
