"""Reports that rebuild the stored hierarchy, either as an atomic release or in pure SQL."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootward.errors import ReleaseAuditError
from rootward.functions.paths import format_path
from rootward.jobs.hierarchy import publish_release
from rootward.operators.changes import apply_changes
from rootward.operators.levels import get_level_columns
from rootward.operators.tree import deduplicate_nodes
from rootward.plans.inputs import DIVISION, read_changes, read_costs, read_nodes
from rootward.scale.scratch import checkpoint
from rootward.sources.releases import read_consistent_snapshot
from rootward.sources.warehouse import Table, Warehouse
from rootward.sql import load_script, using

_LEVEL_ROWS_WITH_TOTALS = """
    SELECT id, array_join(cells, '/', '') AS levels, inside.hierarchy IS NOT NULL AS in_subtree,
           bigint(total * 100) AS total_cents
    FROM (SELECT id, array(* EXCEPT (id)) AS cells FROM IDENTIFIER(:target))
    LEFT JOIN (SELECT DISTINCT hierarchy FROM subtree(:node)) inside ON inside.hierarchy = array_compact(cells)
    LEFT JOIN rollup_all() ON ancestor_id = id
"""


def publish_hierarchy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a reorg release that fails midway and return what readers see after the failure and after a retry."""
    warehouse = Warehouse.for_one_run(spark)
    nodes_df = read_nodes(spark, data_dir)
    costs_df = read_costs(spark, data_dir)
    publish_release(warehouse, deduplicate_nodes(nodes_df), costs_df)
    updated_nodes_df = checkpoint(
        apply_changes(nodes_df, read_changes(spark, data_dir))
    )
    with suppress(ReleaseAuditError):
        publish_release(
            warehouse, updated_nodes_df, costs_df, audit=_simulate_release_failure
        )
    after_failure_df = checkpoint(_read_release_snapshot(warehouse, "stopped"))
    publish_release(warehouse, updated_nodes_df, costs_df)
    return after_failure_df.union(_read_release_snapshot(warehouse, "resumed"))


def rebuild_from_sql(
    spark: SparkSession, data_dir: str, table: str = "bi_hi", node: str = DIVISION
) -> DataFrame:
    """Stage nodes and costs, rebuild paths and levels in pure SQL, and return each row's rollup and subtree flag."""
    warehouse = Warehouse.for_one_run(spark)
    warehouse.nodes.replace(read_nodes(spark, data_dir))
    warehouse.costs.replace(read_costs(spark, data_dir))
    with using(warehouse):
        spark.sql(load_script("define"))
        spark.sql(load_script("store_paths"), {"nodes": str(warehouse.nodes)})
        spark.sql(load_script("store_levels"), {"target": table})
        return spark.sql(_LEVEL_ROWS_WITH_TOTALS, {"target": table, "node": node})


def _simulate_release_failure(table: Table, content: DataFrame) -> None:
    raise ReleaseAuditError(f"The rehearsal stops once {table} is written.")


def _read_release_snapshot(warehouse: Warehouse, snapshot_label: str) -> DataFrame:
    """Read paths, levels and totals, using full outer joins to expose any mismatch between their releases."""
    paths_df, levels_df, totals_df = read_consistent_snapshot(
        warehouse.paths, warehouse.levels, warehouse.totals
    )
    formatted_levels_df = levels_df.select(
        "id", format_path(F.array(*get_level_columns(levels_df))).alias("levels")
    )
    joined_df = paths_df.join(formatted_levels_df, "id", "full").join(
        totals_df.withColumnRenamed("ancestor_id", "id"), "id", "full"
    )
    return joined_df.select(
        F.lit(snapshot_label).alias("moment"),
        "id",
        format_path().alias("path"),
        "levels",
        "total_cents",
    )
