"""Reports that roll costs up the cost center hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rootward.analytics import costs, requests
from rootward.operators import rollup
from rootward.plans.inputs import (
    DIVISION,
    load_all_paths,
    read_costs,
    read_nodes,
    load_tree,
    load_stored_paths,
    create_warehouse_with_paths,
)
from rootward.sources.tables import read_table


def facts_under(spark: SparkSession, data_dir: str, node: str = DIVISION) -> DataFrame:
    """Return the postings of a cost center's descendants, excluding its own."""
    return costs.convert_amounts_to_cents(
        rollup.facts_under(
            load_stored_paths(spark, data_dir), read_costs(spark, data_dir), node
        )
    )


def total_strict(spark: SparkSession, data_dir: str, node: str = DIVISION) -> DataFrame:
    """Sum the costs of a cost center's descendants, excluding its own."""
    paths = load_stored_paths(spark, data_dir)
    return rollup.total_under(
        paths, read_costs(spark, data_dir), node, costs.total_cents()
    )


def total_inclusive(
    spark: SparkSession, data_dir: str, node: str = DIVISION
) -> DataFrame:
    """Sum the costs of a cost center and all its descendants."""
    paths = load_stored_paths(spark, data_dir)
    return rollup.rollup(
        paths, read_costs(spark, data_dir), costs.total_cents(), only=node
    )


def rollup_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The costs at or below every cost center."""
    return rollup.rollup(
        load_stored_paths(spark, data_dir),
        read_costs(spark, data_dir),
        costs.total_cents(),
    )


def subtree_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the path and cost tables, then return each cost center's own, descendant and inclusive costs."""
    warehouse = create_warehouse_with_paths(spark, data_dir)
    warehouse.costs.replace(read_costs(spark, data_dir))
    return costs.build_subtree_report(warehouse.paths.read(), warehouse.costs.read())


def rollup_count_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up costs, counting each posting once per ancestor even with multiple parents or cycles."""
    return costs.roll_up_distinct_postings(
        read_nodes(spark, data_dir), read_costs(spark, data_dir)
    )


def rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up costs by month, with year-to-date totals and the same month of the prior year."""
    return costs.build_monthly_report(
        load_all_paths(spark, data_dir), read_costs(spark, data_dir)
    )


def plan_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolled-up budgets with rolled-up actual costs, per cost center and year."""
    plans = read_table(spark, data_dir, "cost_plans")
    return costs.compare_plan_to_actual(
        load_all_paths(spark, data_dir), read_costs(spark, data_dir), plans
    )


def batch_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtree totals for all report requests, each with its own node and date range."""
    report_requests = read_table(spark, data_dir, "report_requests")
    return requests.compute_request_totals(
        load_all_paths(spark, data_dir), read_costs(spark, data_dir), report_requests
    )


def reader_scope_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals across each reader's requested subtrees, counting overlaps once."""
    report_requests = read_table(spark, data_dir, "report_requests")
    return requests.compute_reader_totals(
        load_tree(spark, data_dir), read_costs(spark, data_dir), report_requests
    )
