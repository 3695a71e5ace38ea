"""Warehouse lifecycle jobs: bootstrap from CSV files, reload, profile and tear down."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootward.errors import WarehouseError
from rootward.jobs.hierarchy import rebuild
from rootward.jobs.loading import load_costcenters, load_costs
from rootward.scale.parallel import run_concurrently
from rootward.scale.scratch import checkpoint, union_all
from rootward.sources.csv_files import COMMAS, CsvFormat
from rootward.sources.tables import COSTS_SCHEMA
from rootward.sources.warehouse import FINAL, STAGING, Warehouse


def bootstrap(
    spark: SparkSession,
    costcenter_folder: str,
    cost_folder: str,
    root: Any,
    namespace: str,
    location: str | None = None,
    cost_schema: str = COSTS_SCHEMA,
    csv: CsvFormat = COMMAS,
) -> Warehouse:
    """Create the warehouse layers, load both folders, and materialize the path and level tables.

    Paths start at ``root`` or, if it is None, at every cost center without a parent. The cost load and the hierarchy
    build run concurrently. If one fails, the other still completes, and a rerun finishes the remaining work.
    """
    warehouse = Warehouse(spark, namespace, location).create()
    run_concurrently(
        spark,
        lambda: reload_hierarchy(
            warehouse, costcenter_folder, None if root is None else [root], csv
        ),
        lambda: load_costs(warehouse, cost_folder, cost_schema, csv),
    )
    return warehouse


def reload_hierarchy(
    warehouse: Warehouse,
    folder: str,
    roots: Sequence[Any] | None = None,
    csv: CsvFormat = COMMAS,
) -> DataFrame:
    """Replace the staged hierarchy with a full export and rebuild from it. Returns the per-file load report."""
    report = load_costcenters(warehouse, folder, csv=csv)
    rebuild(warehouse, roots)
    return report


def describe(warehouse: Warehouse) -> DataFrame:
    """Return each stored column's data type, table row count and null count. Each table is scanned once."""
    tables = warehouse.tables(STAGING) + warehouse.tables(FINAL)
    if not tables:
        raise WarehouseError(f"Namespace {warehouse.namespace} has no tables.")
    return union_all(table.describe() for table in tables)


def teardown(warehouse: Warehouse) -> DataFrame:
    """Drop both layers. Returns one row per table, with ``rows_removed`` and a ``still_exists`` flag."""
    tables = [
        (layer, table)
        for layer in (STAGING, FINAL)
        for table in warehouse.tables(layer)
    ]
    report = warehouse.spark.sql(
        "SELECT '' AS layer, '' AS table_name, 0L AS rows_removed LIMIT 0"
    )
    for layer, table in tables:
        report = report.union(
            table.read().agg(F.lit(layer), F.lit(table.name), F.count("*"))
        )
    report = checkpoint(report) if tables else report
    warehouse.drop()
    remaining_tables = [
        f"{layer}.{table.name}" for layer, table in tables if table.exists()
    ]
    return report.withColumn(
        "still_exists", F.concat_ws(".", "layer", "table_name").isin(remaining_tables)
    )
