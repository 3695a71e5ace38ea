"""Loaders for the input tables and hierarchy representations shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rootward.jobs.hierarchy import materialize_paths
from rootward.operators.traversal import build_paths
from rootward.operators.tree import build_tree
from rootward.sources.tables import read_table
from rootward.sources.warehouse import Warehouse

COMPANY, DIVISION = "G0001", "G0020"


def read_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cost centers as an adjacency list."""
    return read_table(spark, data_dir, "costcenter_raw")


def read_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cost postings."""
    return read_table(spark, data_dir, "costs_raw")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cost center change feed."""
    return read_table(spark, data_dir, "costcenter_changes")


def load_all_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all root-to-node paths, without the name column."""
    return build_paths(read_nodes(spark, data_dir).drop("name"))


def load_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy as a tree, with one path per cost center."""
    return build_tree(read_nodes(spark, data_dir))


def create_warehouse_with_paths(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a new warehouse and materialize the path table in it."""
    warehouse = Warehouse.for_one_run(spark)
    materialize_paths(warehouse, read_nodes(spark, data_dir))
    return warehouse


def load_stored_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the path table in a new warehouse and read it back."""
    return create_warehouse_with_paths(spark, data_dir).paths.read()
