"""Apply a change feed to the stored hierarchy and maintain its history. Merges write only the changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN
from rootward.operators.changes import (
    STATE_COLUMNS,
    changed_paths,
    build_history,
    active_nodes,
    newer_states,
    initial_states,
)
from rootward.scale.scratch import checkpoint
from rootward.sources.deltas import DeltaTable
from rootward.sources.warehouse import Warehouse

CURRENT = "costcenter_current"
HISTORY = "costcenter_history"


def initialize_hierarchy(warehouse: Warehouse, nodes: DataFrame) -> DataFrame:
    """Write and return the initial adjacency list, with one row per id, that later changes are merged into."""
    table = warehouse.staging(CURRENT)
    table.replace(initial_states(nodes))
    return active_nodes(table.read())


def merge_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Upsert openings, moves, renames and closures into the stored adjacency list. Returns it with ``change_id``.

    Each stored row, including tombstones for closed nodes, records the change that produced it. The feed may
    therefore arrive in parts, out of order or more than once.
    """
    state_table = DeltaTable.of_latest(
        warehouse.staging(CURRENT), ["id"], STATE_COLUMNS
    )
    state_table.apply(checkpoint(newer_states(state_table.read_keys(changes), changes)))
    return active_nodes(state_table.read(), "change_id")


def refresh_stored_paths(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Run :func:`merge_changes` and incrementally update the path table.

    The path table must have one path per id and be up to date apart from ``changes``.
    Returns the paths with their ``state``: ``new``, ``moved`` or ``kept``.
    """
    path_updates = merge_and_get_pending_paths(warehouse, changes)
    store_paths(warehouse, path_updates)
    state = F.when(F.col("before").isNull(), "new").when(
        F.col("before") != F.col(PATH_COLUMN), "moved"
    )
    return (
        warehouse.paths.read()
        .join(path_updates.select("id", state.alias("state")), "id", "left")
        .fillna("kept", "state")
    )


def merge_and_get_pending_paths(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Run :func:`merge_changes` and return the :func:`~rootward.operators.changes.changed_paths` not yet written."""
    return changed_paths(
        warehouse.paths.read(),
        merge_changes(warehouse, changes).drop("change_id"),
        changes,
    )


def store_paths(warehouse: Warehouse, path_updates: DataFrame) -> None:
    """Upsert ``path_updates`` into the path table. A null path deletes the row."""
    DeltaTable.of_latest(
        warehouse.paths,
        ["id"],
        ["name", PATH_COLUMN],
        visible=f"{PATH_COLUMN} IS NOT NULL",
    ).apply(path_updates)


def store_history(
    warehouse: Warehouse, nodes: DataFrame, changes: DataFrame
) -> DataFrame:
    """Overwrite and return the history table, which holds every version of every cost center."""
    table = warehouse.final(HISTORY)
    table.replace(build_history(nodes, changes))
    return table.read()
