"""Flattened level tables and subtotals for BI tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rootward.analytics.costs import build_period_cube, total_cents
from rootward.functions.paths import PATH_COLUMN, depth, format_path
from rootward.jobs import extract, hierarchy
from rootward.operators import levels
from rootward.plans.inputs import (
    load_all_paths,
    read_changes,
    read_costs,
    read_nodes,
    create_warehouse_with_paths,
)
from rootward.scale.skew import skew_join
from rootward.sources.warehouse import Warehouse


def level_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hierarchy into a level table with one column per level."""
    return levels.to_levels(load_all_paths(spark, data_dir))


def materialize_levels(
    spark: SparkSession, data_dir: str, table: str = "bi_hi"
) -> DataFrame:
    """Write the stored paths to a named level table and return its rows with the level columns concatenated."""
    levels_df = hierarchy.materialize_levels(
        create_warehouse_with_paths(spark, data_dir), table
    )
    level_values = _cells(levels_df)
    return levels_df.select(
        "id",
        depth(level_values).alias("level_count"),
        format_path(level_values).alias("levels"),
        (depth(level_values) - depth(F.array_compact(level_values))).alias(
            "null_cells"
        ),
    )


def append_level_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new cost centers to the stored level table and return all rows, flagging the appended ones."""
    warehouse = Warehouse.for_one_run(spark)
    warehouse.nodes.replace(read_nodes(spark, data_dir))
    warehouse.levels.replace(level_columns(spark, data_dir))
    hierarchy.append_newcomers(warehouse, read_changes(spark, data_dir))
    levels_df = warehouse.levels.read()
    formatted_df = levels_df.select(
        "id", format_path(_cells(levels_df)).alias("levels")
    )
    existing_ids_df = (
        warehouse.nodes.read().select("id", F.lit(False).alias("appended")).distinct()
    )
    return skew_join(formatted_df, existing_ids_df, "id", "left").fillna(
        True, ["appended"]
    )


def level_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a level table of names instead of ids and return each path as a breadcrumb."""
    labels_df = hierarchy.materialize_labels(
        Warehouse.for_one_run(spark), read_nodes(spark, data_dir)
    )
    return labels_df.select(
        "id", F.array_compact(_cells(labels_df)).alias(PATH_COLUMN)
    ).select(
        "id",
        F.element_at(PATH_COLUMN, -1).alias("label"),
        depth().alias("depth"),
        format_path(separator=" > ").alias("breadcrumb"),
    )


def level_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subtotal at each drill-down step of the level table."""
    table = Warehouse.for_one_run(spark).levels
    table.replace(level_columns(spark, data_dir))
    subtotals_df = levels.drilldown(
        table.read(), read_costs(spark, data_dir), total_cents()
    )
    return subtotals_df.select(
        format_path().alias("path"), "id", depth().alias("depth"), "total_cents"
    )


def level_period_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard subtotals for the top three levels by year and quarter."""
    return build_period_cube(
        load_all_paths(spark, data_dir), read_costs(spark, data_dir)
    )


def bi_cost_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all postings with their level columns, partitioned by month, and return the control totals."""
    warehouse = Warehouse.for_one_run(spark)
    published = extract.publish_extract(
        warehouse, level_columns(spark, data_dir), read_costs(spark, data_dir)
    )
    return extract.compute_control_totals(published)


def _cells(table: DataFrame) -> Column:
    return F.array(*table.drop("id").columns)
