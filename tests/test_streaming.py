"""Tests for exactly-once processing when a stream fails mid-batch and restarts."""

from datetime import date
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from rootward.sources.deltas import DeltaTable
from rootward.sources.tables import CHANGES_SCHEMA, COSTS_SCHEMA, SCHEMAS
from rootward.sources.warehouse import Table
from rootward.streaming import changes, files, postings
from rootward.streaming.batches import read_parquet_stream
from tests.building import make_arrow_table, change, make_df, make_posting
from tests.comparing import collect_row_counts
from tests.failing import stopping_after

PATHS = [("r", ["r"]), ("a", ["r", "a"]), ("b", ["r", "a", "b"])]
INITIAL_POSTINGS = [
    make_posting("b", 1, "2025-06-01", "1"),
    make_posting("lost", 2, "2025-06-01", "2"),
    make_posting("r", None, None),
]
LATE_POSTINGS = [
    make_posting("b", 1, "2025-06-01", "1"),
    make_posting("a", 4, "2021-01-01", "1"),
    make_posting("r", None, None),
]


@pytest.fixture
def run_with_crash(spark, warehouse, tmp_path):
    """Return a function that streams two files, fails on the second after the named method, then restarts."""
    warehouse.paths.replace(make_df(spark, PATHS, "id string, hierarchy array<string>"))
    file_counter = count()

    def run(
        start_stream,
        method,
        first_batch=INITIAL_POSTINGS,
        second_batch=LATE_POSTINGS,
        schema=COSTS_SCHEMA,
    ):
        def process_batch(rows):
            pq.write_table(
                make_arrow_table(rows, schema),
                tmp_path / f"{next(file_counter)}.parquet",
            )
            start_stream(
                warehouse, read_parquet_stream(spark, str(tmp_path), schema)
            ).awaitTermination()

        process_batch(first_batch)
        with stopping_after(Table if hasattr(Table, method) else DeltaTable, method):
            process_batch(second_batch)
        process_batch([])

    return run


@pytest.mark.parametrize("method", ["holds", "apply"])
def test_subtree_totals_are_correct_after_restart(warehouse, run_with_crash, method):
    run_with_crash(postings.keep_subtree_totals, method)
    latest_date = date(2025, 6, 1)
    totals_df = warehouse.final(postings.LIVE_TOTALS_TABLE).read()
    assert sorted(totals_df.collect()) == [
        ("a", 3, 600, latest_date),
        ("b", 2, 200, latest_date),
        ("r", 5, 600, latest_date),
    ]


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    warehouse.paths.replace(make_df(spark, PATHS, "id string, hierarchy array<string>"))
    for file_name in ("1.parquet", "2.parquet"):
        pq.write_table(
            make_arrow_table([make_posting("r", 1, None)], COSTS_SCHEMA),
            tmp_path / file_name,
        )
    stream_df = read_parquet_stream(
        spark, str(tmp_path), COSTS_SCHEMA, maxFilesPerTrigger="1"
    )
    query = postings.keep_subtree_totals(
        warehouse, stream_df, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert warehouse.final(postings.LIVE_TOTALS_TABLE).read().collect() == [
            ("r", 2, 200, None)
        ]
    finally:
        query.stop()


def test_late_postings_update_totals_for_their_event_date(warehouse, run_with_crash):
    run_with_crash(postings.keep_division_days, "apply")
    daily_totals_df = warehouse.final(postings.DAILY_DIVISION_TOTALS_TABLE).read()
    assert sorted(daily_totals_df.collect()) == [
        ("a", date(2021, 1, 1), 1, 400),
        ("a", date(2025, 6, 1), 2, 200),
    ]


def test_each_posting_is_enriched_or_quarantined(warehouse, run_with_crash):
    run_with_crash(postings.enrich, "write_batch")
    enriched_df = warehouse.final(postings.ENRICHED).read().select("hierarchy")
    assert collect_row_counts(enriched_df) == {
        (("r", "a", "b"),): 2,
        (("r", "a"),): 1,
        (("r",),): 2,
    }
    assert collect_row_counts(
        warehouse.staging(postings.HELD).read().select("costcenterid")
    ) == {("lost",): 1}


def test_deduplicates_across_restarts(warehouse, run_with_crash, either_strategy):
    run_with_crash(
        postings.drop_repeats, "write_batch", first_batch=INITIAL_POSTINGS * 2
    )
    deduplicated_df = (
        warehouse.final(postings.DISTINCT_COSTS_TABLE).read().drop("month", "batch_no")
    )
    assert collect_row_counts(deduplicated_df) == dict.fromkeys(
        INITIAL_POSTINGS + LATE_POSTINGS, 1
    )


@pytest.mark.parametrize("method", ["apply", "write_batch"])
def test_alert_is_emitted_once_in_batch_that_exceeds_budget(
    spark, warehouse, run_with_crash, method
):
    budgets = [
        (1, "b", 2025, 99),
        (2, "b", 2025, 5),
        (3, "a", 2025, 5),
        (4, "r", 2025, 5),
    ]
    plans_df = make_df(spark, budgets, SCHEMAS["cost_plans"])
    first_batch = [
        make_posting("b", 6),
        make_posting("b", -50),
        make_posting("b", 70, "2024-01-01"),
    ]
    run_with_crash(
        partial(postings.watch_budgets, plans=plans_df),
        method,
        first_batch,
        [make_posting("b", 9)],
    )
    alerts_df = warehouse.final(postings.ALERTS).read()
    assert sorted(alerts_df.collect()) == [
        ("a", 2025, 1000, 1500, 1),
        ("b", 2025, 500, 600, 0),
    ]


@pytest.mark.parametrize("method", ["write_batch", "apply"])
def test_out_of_order_change_does_not_restore_deleted_id(
    warehouse, run_with_crash, method
):
    deletion = change(1, "2025-05-01", "a", deleted=True)
    late_changes = [
        deletion,
        change(2, "2025-04-01", "a", "Old", "r"),
        change(3, "2025-04-01", "b", "B"),
    ]
    run_with_crash(
        changes.keep_latest_states,
        method,
        [deletion, deletion],
        late_changes,
        CHANGES_SCHEMA,
    )
    latest_df = (
        warehouse.final(changes.LATEST)
        .read()
        .select("id", "change_id", "deleted", "changes")
    )
    assert sorted(latest_df.collect()) == [("a", 1, True, 2), ("b", 3, False, 1)]
