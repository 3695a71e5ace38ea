"""Cost reports over a path table. A posting is counted once per path that ends at its cost center."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rootward.functions.values import cents, month_start, coalesce_zero, sum_or_zero
from rootward.operators.levels import build_level_cube
from rootward.operators.loops import sum_over_reachable_nodes
from rootward.operators.rollup import Measures, explode_to_ancestors, own_totals, rollup


def total_cents() -> Measures:
    """Return the ``total_cents`` measure."""
    return {"total_cents": cents()}


def posting_measures() -> Measures:
    """Return the ``postings`` and ``total_cents`` measures."""
    return {"postings": F.lit(1), **total_cents()}


def dated(costs: DataFrame) -> DataFrame:
    """Return the postings with a non-null date."""
    return costs.where(F.col("date").isNotNull())


def convert_amounts_to_cents(costs: DataFrame) -> DataFrame:
    """Replace the ``amount`` column with ``amount_cents``."""
    return costs.withColumn("amount", cents()).withColumnRenamed(
        "amount", "amount_cents"
    )


def build_subtree_report(paths: DataFrame, costs: DataFrame) -> DataFrame:
    """Return each cost center's own costs, its descendants' costs, and the inclusive total."""
    is_self = F.col("distance") == 0
    ancestor_rows = explode_to_ancestors(
        paths, own_totals(costs, posting_measures()), "left"
    )
    return ancestor_rows.groupBy(F.col("ancestor_id").alias("id")).agg(
        F.count("*").alias("members"),
        sum_or_zero("postings").alias("postings"),
        F.sum(F.when(is_self, F.col("total_cents"))).alias("own_cents"),
        F.sum(F.when(~is_self, F.col("total_cents"))).alias("strict_cents"),
        F.sum("total_cents").alias("inclusive_cents"),
    )


def roll_up_distinct_postings(nodes: DataFrame, costs: DataFrame) -> DataFrame:
    """Roll up costs directly from the adjacency list, counting a posting once even if multiple paths reach it.

    No root is required and cycles are allowed. ``costcenters`` counts the reachable ids that have postings.
    """
    node_totals = own_totals(costs, posting_measures())
    totals = sum_over_reachable_nodes(
        nodes,
        node_totals.select(
            "id", F.lit(1).alias("costcenters"), "postings", "total_cents"
        ),
    )
    return (
        totals.join(nodes.select("id").distinct(), "id")
        .drop("on_loop")
        .withColumnRenamed("id", "ancestor_id")
    )


def compute_monthly_totals(paths: DataFrame, costs: DataFrame) -> DataFrame:
    """Roll up ``total_cents`` per ``ancestor_id`` for each ``month`` with postings. Null amounts count as 0."""
    costs_with_month = dated(costs).withColumn("month", month_start())
    return rollup(
        paths, costs_with_month, {"total_cents": coalesce_zero(cents())}, by=["month"]
    )


def build_monthly_report(paths: DataFrame, costs: DataFrame) -> DataFrame:
    """Extend :func:`compute_monthly_totals` with year-to-date totals and the same month of the prior year."""
    node_window = Window.partitionBy("ancestor_id")
    prior_year_window = node_window.orderBy(
        F.year("month") * 12 + F.month("month")
    ).rangeBetween(-12, -12)
    ytd_window = Window.partitionBy("ancestor_id", F.year("month")).orderBy("month")
    return (
        compute_monthly_totals(paths, costs)
        .withColumn("prior_year_cents", F.max("total_cents").over(prior_year_window))
        .withColumn("ytd_cents", F.sum("total_cents").over(ytd_window))
        .select("ancestor_id", "month", "total_cents", "ytd_cents", "prior_year_cents")
    )


def build_period_cube(paths: DataFrame, costs: DataFrame, levels: int = 3) -> DataFrame:
    """Build all-time, yearly and quarterly dashboard subtotals for the top ``levels`` of the hierarchy."""
    periods = {
        "year": F.year("date").cast("long"),
        "quarter": F.quarter("date").cast("long"),
    }
    return build_level_cube(
        paths,
        dated(costs).withColumns(periods),
        posting_measures(),
        levels,
        list(periods),
    )


def current_plans(plans: DataFrame) -> DataFrame:
    """Return the latest revision's ``plan_cents`` per ``costcenterid`` and ``year``, even if the amount is null."""
    return (
        plans.where(F.col("plan_year").isNotNull())
        .groupBy("costcenterid", F.col("plan_year").cast("long").alias("year"))
        .agg(F.max_by(cents(), "plan_id").alias("plan_cents"))
    )


def compare_plan_to_actual(
    paths: DataFrame, costs: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compare planned and actual costs per cost center and year, aggregating both in a single roll-up."""
    actuals = dated(costs).select(
        "costcenterid", F.year("date").alias("year"), cents().alias("actual_cents")
    )
    plans_and_actuals = current_plans(plans).unionByName(
        actuals, allowMissingColumns=True
    )
    totals = rollup(
        paths,
        plans_and_actuals,
        {"plan_cents": "plan_cents", "actual_cents": "actual_cents"},
        by=["year"],
    )
    return totals.withColumn(
        "variance_cents", coalesce_zero("actual_cents") - coalesce_zero("plan_cents")
    )


def compute_reorganisation_impact(
    old_paths: DataFrame, new_paths: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return the cost centers whose total changes when all costs are restated from ``old_paths`` to ``new_paths``."""
    node_totals = own_totals(costs, total_cents())
    old_costs = explode_to_ancestors(old_paths, node_totals).select(
        "ancestor_id", F.col("total_cents").alias("before_cents")
    )
    new_costs = explode_to_ancestors(new_paths, node_totals).select(
        "ancestor_id", F.col("total_cents").alias("after_cents")
    )
    return (
        old_costs.unionByName(new_costs, allowMissingColumns=True)
        .groupBy(F.col("ancestor_id").alias("id"))
        .agg(
            sum_or_zero("before_cents").alias("before_cents"),
            sum_or_zero("after_cents").alias("after_cents"),
        )
        .withColumn("shift_cents", F.col("after_cents") - F.col("before_cents"))
        .where(F.col("shift_cents") != 0)
    )
