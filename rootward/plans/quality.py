"""Data quality reports for cost centers and their postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rootward.analytics import quality
from rootward.jobs import repair
from rootward.operators import loops
from rootward.plans.inputs import load_all_paths, read_costs, read_nodes
from rootward.sources.warehouse import Warehouse


def validate_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues in the adjacency list that would drop paths or double-count costs."""
    return quality.validate_hierarchy(read_nodes(spark, data_dir))


def loop_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost centers that are their own ancestors, grouped by cycle."""
    return loops.loop_members(read_nodes(spark, data_dir))


def unreachable_costcenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cost centers unreachable from any root, with the cause and the costs excluded from the rollup."""
    return quality.find_unreachable_costs(
        read_nodes(spark, data_dir), read_costs(spark, data_dir)
    )


def reconcile_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile posted totals against rolled-up totals, broken down by month and cause."""
    return quality.reconcile(
        read_nodes(spark, data_dir),
        load_all_paths(spark, data_dir),
        read_costs(spark, data_dir),
    )


def repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate posting ids and the amount by which exact duplicates inflate the totals."""
    return quality.repeated_postings(read_costs(spark, data_dir))


def suggest_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unknown ids to known ids that differ only in case, padding or leading zeros."""
    return quality.suggest_id_repairs(
        read_nodes(spark, data_dir), read_costs(spark, data_dir)
    )


def repair_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a valid tree with a catch-all branch for unassigned records and return the action taken per cost center."""
    warehouse = Warehouse.for_one_run(spark)
    return repair.repair_hierarchy(
        warehouse, read_nodes(spark, data_dir), read_costs(spark, data_dir)
    )
