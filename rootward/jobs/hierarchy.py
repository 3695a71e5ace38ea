"""Jobs that materialize a hierarchy as path, level, label and totals tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.analytics.costs import posting_measures
from rootward.functions.paths import PATH_COLUMN, depth
from rootward.jobs.findings import store_findings
from rootward.operators.changes import latest_states, active_nodes
from rootward.operators.levels import (
    from_levels,
    get_level_columns,
    extract_level_edges,
    to_levels,
)
from rootward.operators.rollup import rollup
from rootward.operators.traversal import build_paths
from rootward.operators.tree import label_paths
from rootward.scale.scratch import checkpoint, releasing_scratch
from rootward.scale.sizes import is_estimated_small, measured, materialize_if_needed
from rootward.scale.skew import skew_join
from rootward.sources.releases import Release
from rootward.sources.warehouse import Table, Warehouse

LABELS = "costcenter_labels"
UNPLACED = "unplaced_costcenters"
IMPORTED = "costcenter_imported"


@releasing_scratch()
def materialize_paths(
    warehouse: Warehouse,
    nodes: DataFrame | None = None,
    roots: Sequence[Any] | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Traverse ``nodes`` (default: the staged hierarchy), overwrite the path table and return it.

    A reachable cycle fails the job and leaves the existing table unchanged.

    :param bucketed: bucket the table by id if it is large. This costs one shuffle now and saves one in every rollup.
    """
    warehouse.create()
    paths = build_paths(warehouse.nodes.read() if nodes is None else nodes, roots)
    warehouse.paths.replace(
        paths, bucket_by="id" if bucketed and not is_estimated_small(paths) else None
    )
    return warehouse.paths.read()


def materialize_levels(
    warehouse: Warehouse, table_name: str | None = None
) -> DataFrame:
    """Overwrite the level table, or the final-layer table ``table_name``, from the stored paths and return it."""
    table = warehouse.final(table_name) if table_name else warehouse.levels
    table.replace(to_levels(warehouse.paths.read()))
    return table.read()


def import_levels(warehouse: Warehouse, level_table: str) -> DataFrame:
    """Convert the catalog table ``level_table``, with any number of levels, to a staged adjacency list and return it."""
    staging_table = warehouse.staging(IMPORTED)
    staging_table.replace(extract_level_edges(warehouse.spark.table(level_table)))
    return staging_table.read()


def rebuild(warehouse: Warehouse, roots: Sequence[Any] | None = None) -> None:
    """Publish a release of the staged hierarchy."""
    publish_release(warehouse, warehouse.nodes.read(), roots=roots)


@releasing_scratch()
def publish_release(
    warehouse: Warehouse,
    nodes: DataFrame,
    costs: DataFrame | None = None,
    roots: Sequence[Any] | None = None,
    audit: Callable[[Table, DataFrame], None] | None = None,
) -> None:
    """Atomically replace the path table, the level table and, if ``costs`` is given, the totals table.

    Once the totals table exists, every release refreshes it, by default from the stored costs. If the job fails at
    any point, readers still see one consistent release, and a rerun completes the new one.

    :param audit: callback invoked with each table and its new data as soon as that is staged. If it raises, for
        example :class:`~rootward.errors.ReleaseAuditError`, the previous release stays published.
    """
    release = Release()
    if costs is None and warehouse.totals.exists():
        costs = warehouse.costs.read()

    def stage_and_audit(
        table: Table, df: DataFrame, bucket_by: str | None = None
    ) -> DataFrame:
        staged_df = release.stage(table, df, bucket_by=bucket_by)
        if audit:
            audit(table, staged_df)
        return staged_df

    paths = build_paths(nodes, roots)
    staged_paths = stage_and_audit(
        warehouse.create().paths,
        paths,
        bucket_by=None if is_estimated_small(paths) else "id",
    )
    stage_and_audit(warehouse.levels, to_levels(staged_paths))
    if costs is not None:
        stage_and_audit(
            warehouse.totals, rollup(staged_paths, costs, posting_measures())
        )
    release.publish()


@releasing_scratch()
def materialize_labels(
    warehouse: Warehouse, nodes: DataFrame | None = None
) -> DataFrame:
    """Write and return the ``(id, label1 .. labelN)`` table, which holds each path as node names instead of ids."""
    table = warehouse.final(LABELS)
    labeled_paths = label_paths(warehouse.nodes.read() if nodes is None else nodes)
    table.replace(to_levels(labeled_paths, path="labels", prefix="label"))
    return table.read()


@releasing_scratch()
def append_newcomers(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Append the nodes created by ``changes`` to the level table, without rebuilding it or adding level columns.

    A new node gets one row per parent path that is shorter than the number of level columns. The parent must be in
    the staged hierarchy. Returns the new nodes that require a rebuild, with the ``reason``.
    """
    changed_nodes = materialize_if_needed(active_nodes(latest_states(changes)))
    referenced_ids = (
        changed_nodes.select("id").union(changed_nodes.select("parentid")).distinct()
    )
    staged_ids = measured(
        skew_join(
            warehouse.nodes.read().select("id"), referenced_ids, "id", "left_semi"
        ).distinct()
    )
    levels = measured(
        skew_join(warehouse.levels.read(), referenced_ids, "id", "left_semi")
    )
    num_levels = len(get_level_columns(levels))

    new_nodes = changed_nodes.join(
        staged_ids.union(levels.select("id")).distinct(), "id", "left_anti"
    )
    parent_paths = skew_join(
        from_levels(levels), staged_ids, "id", "left_semi"
    ).withColumnRenamed("id", "parentid")
    with_parent_paths = skew_join(new_nodes, parent_paths, "parentid", "left")
    new_paths = checkpoint(
        with_parent_paths.withColumn(PATH_COLUMN, F.concat(PATH_COLUMN, F.array("id")))
    )
    warehouse.levels.append(
        to_levels(new_paths.where(depth() <= num_levels), num_levels)
    )

    min_depth = F.min(depth())
    reason = (
        F.when(F.col("parentid").isNull(), "new_root")
        .when(min_depth.isNull(), "parent_without_path")
        .when(min_depth > num_levels, "too_deep")
    )
    unplaced_nodes = (
        new_paths.groupBy("id", "name", "parentid")
        .agg(reason.alias("reason"))
        .dropna(subset="reason")
    )
    return store_findings(
        warehouse.staging(UNPLACED),
        unplaced_nodes,
        "new cost centers gained no level row",
    )
