"""Streaming jobs that consume the hierarchy change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootward.functions.paths import PATH_COLUMN, parent_of
from rootward.functions.values import cents, month_label, coalesce_zero
from rootward.jobs.reorganise import merge_and_get_pending_paths, store_paths
from rootward.operators.changes import STATE_COLUMNS, latest_states
from rootward.operators.rollup import explode_to_ancestors, own_totals, sums
from rootward.scale.scratch import checkpoint
from rootward.sources.deltas import DeltaTable
from rootward.sources.tables import CHANGES_SCHEMA
from rootward.sources.warehouse import BATCH_COLUMN, Warehouse
from rootward.streaming.batches import append_deduplicated, start

CHANGE_LOG = "costcenter_change_log"
LATEST = "costcenter_latest"
OWN_TOTALS = "own_totals"
RESTATED_TOTALS = "restated_subtree_totals"

_MEASURE_COLUMNS = ("postings", "amounts", "cents")


def keep_latest_states(
    warehouse: Warehouse, changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest change and the ``changes`` count per id, handling duplicate and out-of-order events.

    Changes are first deduplicated into a change log. Only newly logged changes are merged into the state table.
    """
    change_log = warehouse.staging(CHANGE_LOG)
    change_log.create(
        f"{CHANGES_SCHEMA}, month string, {BATCH_COLUMN} bigint",
        ["month", BATCH_COLUMN],
    )
    merge_exprs = {
        column: f"max_by({column}, struct(effective_on, change_id))"
        for column in STATE_COLUMNS
    }
    state_table = DeltaTable(
        warehouse.final(LATEST), ["id"], merge_exprs | {"changes": "sum(changes)"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_deduplicated(
            change_log,
            batch_id,
            batch_df.withColumn("month", month_label("effective_on")),
        )
        new_changes_df = change_log.read().where(F.col(BATCH_COLUMN) == batch_id)
        state_table.apply(
            latest_states(new_changes_df, F.count("*").alias("changes")), str(batch_id)
        )

    return start(changes, process_batch, warehouse, LATEST, interval)


def start_restated_totals_stream(
    warehouse: Warehouse,
    postings: DataFrame,
    changes: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain subtree totals from both postings and changes, restating historical costs when a subtree moves.

    Requires an initialized hierarchy and its path table. Direct totals are also kept for every cost center, with or
    without a path. When its path changes, they are subtracted from its old ancestors and added to its new ones.
    """
    own_totals_table = DeltaTable.of_sums(
        warehouse.final(OWN_TOTALS), ["id"], _MEASURE_COLUMNS
    )
    totals_table = DeltaTable.of_sums(
        warehouse.final(RESTATED_TOTALS),
        ["ancestor_id"],
        _MEASURE_COLUMNS,
        visible="postings > 0",
    )
    measures = {
        "postings": F.lit(1),
        "amounts": F.col("amount").isNotNull().cast("int"),
        "cents": coalesce_zero(cents()),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = checkpoint(
            own_totals(batch_df.dropna(subset="costcenterid"), measures)
        )
        own_totals_table.apply(batch_totals_df, str(batch_id))
        changed_paths_df = merge_and_get_pending_paths(
            warehouse,
            checkpoint(batch_df.dropna(subset="id").select("id", *STATE_COLUMNS)),
        )
        moved_totals_df = own_totals_table.read_keys(changed_paths_df).join(
            changed_paths_df, "id"
        )
        deltas_df = explode_to_ancestors(
            warehouse.paths.read(), batch_totals_df
        ).select("ancestor_id", *_MEASURE_COLUMNS)
        deltas_df = deltas_df.union(
            _explode_signed_measures(moved_totals_df, "before", -1)
        ).union(_explode_signed_measures(moved_totals_df, PATH_COLUMN, 1))
        # Write the paths last, so that a replay detects the same moves until they have been applied to the totals.
        totals_table.apply(
            deltas_df.groupBy("ancestor_id").agg(*sums(_MEASURE_COLUMNS)), str(batch_id)
        )
        store_paths(warehouse, changed_paths_df)

    events_df = postings.select("costcenterid", "amount").unionByName(
        changes.select("id", *STATE_COLUMNS), allowMissingColumns=True
    )
    return start(events_df, process_batch, warehouse, RESTATED_TOTALS, interval)


def read_restated_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``parentid``, ``postings`` and ``total_cents`` for each cost center with postings in its subtree."""
    totals_df = (
        warehouse.final(RESTATED_TOTALS).read().withColumnRenamed("ancestor_id", "id")
    )
    total_cents = F.when(F.col("amounts") > 0, F.col("cents")).alias("total_cents")
    joined_df = totals_df.join(warehouse.paths.read(), "id")
    return joined_df.select(
        "id", parent_of().alias("parentid"), "postings", total_cents
    )


def _explode_signed_measures(
    totals_df: DataFrame, path_column: str, sign: int
) -> DataFrame:
    return totals_df.select(
        F.explode(path_column), *(sign * F.col(measure) for measure in _MEASURE_COLUMNS)
    )
