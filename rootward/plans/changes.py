"""Reports on reorganisations of the cost center hierarchy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rootward.analytics.costs import posting_measures, compute_reorganisation_impact
from rootward.functions.paths import format_path
from rootward.jobs import carve_out, reorganise
from rootward.jobs.hierarchy import materialize_paths
from rootward.operators import changes
from rootward.operators.traversal import build_paths
from rootward.plans.inputs import (
    DIVISION,
    read_changes,
    read_costs,
    read_nodes,
    load_tree,
)
from rootward.sources.csv_files import parse_line_table
from rootward.sources.tables import COSTCENTERS_SCHEMA, read_table
from rootward.sources.warehouse import Warehouse

YEAR_END = date(2024, 12, 31)


def merge_hierarchy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the adjacency list, merge the change feed into it, and return the result."""
    warehouse = Warehouse.for_one_run(spark)
    reorganise.initialize_hierarchy(warehouse, read_nodes(spark, data_dir))
    return reorganise.merge_changes(warehouse, read_changes(spark, data_dir))


def refresh_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the paths, refresh them from the change feed, and flag those that are new or moved."""
    warehouse = Warehouse.for_one_run(spark)
    materialize_paths(
        warehouse,
        reorganise.initialize_hierarchy(warehouse, read_nodes(spark, data_dir)),
    )
    refreshed = reorganise.refresh_stored_paths(
        warehouse, read_changes(spark, data_dir)
    )
    return refreshed.select("id", "name", format_path().alias("path"), "state")


def hierarchy_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the staged hierarchy and a new full export."""
    export = parse_line_table(
        read_table(spark, data_dir, "costcenter_csv"), COSTCENTERS_SCHEMA
    )
    return changes.diff(read_nodes(spark, data_dir), export.accepted_rows())


def hierarchy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each cost center with its validity period (SCD Type 2)."""
    warehouse = Warehouse.for_one_run(spark)
    return reorganise.store_history(
        warehouse, read_nodes(spark, data_dir), read_changes(spark, data_dir)
    )


def paths_as_of(spark: SparkSession, data_dir: str, day: date = YEAR_END) -> DataFrame:
    """Return each cost center's path as of ``day``, for point-in-time reporting."""
    versions = changes.build_history(
        read_nodes(spark, data_dir), read_changes(spark, data_dir)
    )
    return build_paths(changes.as_of(versions, day)).select(
        "id", "name", format_path().alias("path")
    )


def rollup_as_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up costs using the hierarchy in effect on each posting's date."""
    versions = changes.build_history(
        read_nodes(spark, data_dir),
        read_changes(spark, data_dir),
        tracked=("parentid",),
    )
    return changes.rollup_as_posted(
        versions, read_costs(spark, data_dir), posting_measures()
    )


def reorg_cost_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals that change when all costs are restated under the reorganised hierarchy."""
    reorganised = changes.apply_changes(
        read_nodes(spark, data_dir), read_changes(spark, data_dir)
    )
    new_paths = build_paths(reorganised.drop("name"))
    return compute_reorganisation_impact(
        load_tree(spark, data_dir), new_paths, read_costs(spark, data_dir)
    )


def carve_out_subtree(
    spark: SparkSession, data_dir: str, node: str = DIVISION
) -> DataFrame:
    """Carve out a division with its postings, plans and employees, and count records per side and cost center."""
    warehouses = {side: Warehouse.for_one_run(spark) for side in ("carved", "kept")}
    tables = (
        read_table(spark, data_dir, name)
        for name in ("costcenter_raw", "costs_raw", "cost_plans", "employees")
    )
    carve_out.carve_out(warehouses["carved"], warehouses["kept"], node, *tables)
    return carve_out.build_inventory(warehouses, remainder_on="kept")
