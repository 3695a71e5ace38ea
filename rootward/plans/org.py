"""Reports on the org chart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rootward.analytics import org, settlement
from rootward.plans.inputs import read_costs, load_tree
from rootward.sources.tables import read_table


def org_reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each employee's reporting chain, flagging cycles and missing managers."""
    return org.build_reporting_chains(read_table(spark, data_dir, "employees"))


def org_span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team size and payroll per employee, reassigning leavers' reports to the nearest active manager."""
    return org.compute_span_of_control(read_table(spark, data_dir, "employees"))


def org_inherited_costcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's cost center, falling back to the nearest manager who has one."""
    return org.resolve_inherited_costcenters(read_table(spark, data_dir, "employees"))


def org_common_costcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest common ancestor of each employee's cost center and their manager's."""
    return org.find_lowest_common_costcenters(
        read_table(spark, data_dir, "employees"), load_tree(spark, data_dir)
    )


def cost_per_head(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Roll up headcount, payroll and annual costs over the cost center tree and compute the cost per head."""
    employees_df = read_table(spark, data_dir, "employees")
    return org.compute_cost_per_head(
        load_tree(spark, data_dir), read_costs(spark, data_dir), employees_df, year
    )


def org_turnover_monthly(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Compute monthly hires, leavers, headcount and turnover under each manager."""
    return org.compute_monthly_turnover(
        read_table(spark, data_dir, "employees"), first_month, last_month
    )


def settle_reciprocal_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cost center's costs after reciprocal allocation for managing other cost centers' employees."""
    return settlement.settle_costs(
        read_costs(spark, data_dir), read_table(spark, data_dir, "employees")
    )
