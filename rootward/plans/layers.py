"""Reports on warehouse table metadata and teardown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rootward.jobs import lifecycle
from rootward.jobs.hierarchy import rebuild
from rootward.plans.inputs import read_costs, read_nodes
from rootward.sources.warehouse import Warehouse


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse, then list every column with its data type, row count and null count."""
    return lifecycle.describe(_create_populated_warehouse(spark, data_dir))


def teardown_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse, then drop its staging and final layers and report the dropped tables."""
    return lifecycle.teardown(_create_populated_warehouse(spark, data_dir))


def _create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.for_one_run(spark)
    warehouse.nodes.replace(read_nodes(spark, data_dir))
    warehouse.costs.replace(read_costs(spark, data_dir))
    rebuild(warehouse)
    return warehouse
