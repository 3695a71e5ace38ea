"""Org chart reports: reporting chains, spans of control, and their relation to the cost center tree."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN, parent_of, parent_path, format_path
from rootward.functions.values import cents, sum_or_zero
from rootward.operators.climb import MISSING_PARENT, ROOTED, climb
from rootward.operators.paths import closure
from rootward.operators.rollup import explode_to_ancestors, own_totals, sums
from rootward.operators.traversal import as_nodes
from rootward.operators.tree import lowest_common_ancestors
from rootward.scale.sizes import choose_partition_count
from rootward.scale.skew import skew_join


def build_reporting_chains(employees: DataFrame) -> DataFrame:
    """Build each employee's top-down reporting chain. ``status`` gives the reason when a chain is broken."""
    chains = climb(_build_org_nodes(employees), trail=F.array("id"))
    return chains.replace(
        {ROOTED: "placed", MISSING_PARENT: "missing_manager"}, subset="status"
    ).select(
        F.col("id").alias("employee_id"),
        "status",
        "top_id",
        format_path("trail").alias("chain"),
        (F.col("steps") + 1).alias("depth"),
    )


def compute_span_of_control(employees: DataFrame) -> DataFrame:
    """Compute each active employee's acting manager, report counts and payroll, skipping former employees in chains."""
    is_active = F.col("left_on").isNull()
    chains = climb(
        _build_org_nodes(employees, "salary", "left_on"),
        trail=F.when(is_active, F.array("id")).otherwise(F.array()),
    )
    active_paths = chains.where(is_active & (F.col("status") == ROOTED)).select(
        F.col("trail").alias(PATH_COLUMN),
        parent_of("trail").alias("manager"),
        cents("salary").alias("pay"),
    )
    distance = F.col("distance")
    return (
        closure(active_paths)
        .groupBy(F.col("ancestor_id").alias("employee_id"))
        .agg(
            F.max(F.when(distance == 0, F.col("manager"))).alias("acting_manager_id"),
            F.count_if(distance == 1).alias("direct_reports"),
            F.count_if(distance > 0).alias("all_reports"),
            sum_or_zero("pay").alias("payroll_cents"),
        )
    )


def compute_monthly_turnover(
    employees: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute monthly hires, leavers, ending and average headcount, and turnover across all of a manager's reports.

    Each employee is modeled as a hire event and a termination event, and headcount is their running sum. Each employee
    is therefore rolled up twice instead of once per month. Employees who left before their hire date are excluded.

    Each team explodes to one row per ancestor manager, and each manager to one row per month. The data is repartitioned
    before both steps based on the org chart's size, so a larger chart produces more tasks instead of larger ones.
    """
    start_month = F.lit(first_month.replace(day=1))
    end_month = F.lit(last_month.replace(day=1))
    hired_on = F.col("hired_on")
    left_on = F.col("left_on")
    zero = F.lit(0)
    has_valid_dates = ~F.coalesce(left_on < hired_on, F.lit(False))

    def build_event(event_date: Column, sign: int, condition: Column) -> Column:
        effective_date = F.greatest(event_date, start_month)
        headcount_delta = F.when(condition, sign).otherwise(0)
        event_count = F.when(condition & (event_date >= start_month), 1).otherwise(0)
        return F.struct(
            F.trunc(effective_date, "month").alias("month"),
            (event_count if sign > 0 else zero).alias("hires"),
            (zero if sign > 0 else event_count).alias("leavers"),
            headcount_delta.alias("change"),
            (headcount_delta * (F.dayofmonth(effective_date) - 1)).alias("days_before"),
        )

    metric_cols = ["hires", "leavers", "change", "days_before"]
    chains = climb(
        _build_org_nodes(employees, "hired_on", "left_on"), trail=F.array("id")
    ).where(F.col("steps") > 0)
    events = F.inline(
        F.array(
            build_event(hired_on, 1, has_valid_dates),
            build_event(left_on, -1, has_valid_dates & left_on.isNotNull()),
        )
    )
    team_totals = (
        chains.select(parent_path("trail").alias("above"), events)
        .groupBy("above", "month")
        .agg(*sums(metric_cols))
    )
    month_count = (
        12 * (last_month.year - first_month.year)
        + last_month.month
        - first_month.month
        + 1
    )
    num_partitions = choose_partition_count(chains.select("trail"), growth=month_count)
    manager_rows = team_totals.repartition(num_partitions, "above").select(
        F.explode("above").alias("employee_id"), "month", *metric_cols
    )
    manager_totals = manager_rows.groupBy("employee_id", "month").agg(
        *sums(metric_cols)
    )
    monthly = _fill_missing_months(
        manager_totals.repartition(num_partitions, "employee_id"),
        metric_cols,
        start_month,
        end_month,
    )
    days_in_month = F.dayofmonth(F.last_day("month"))
    return (
        monthly.withColumn(
            "heads",
            F.sum("change").over(Window.partitionBy("employee_id").orderBy("month")),
        )
        .withColumn(
            "average_heads",
            (F.col("heads") * days_in_month - F.col("days_before")) / days_in_month,
        )
        .withColumn("turnover", F.try_divide("leavers", "average_heads"))
        .drop("change", "days_before")
    )


def resolve_inherited_costcenters(employees: DataFrame) -> DataFrame:
    """Return each employee's cost center and its source, falling back to the nearest manager who has one."""
    nodes = _build_org_nodes(employees, "costcenterid")
    rerooted_nodes = nodes.withColumn(
        "parentid", F.when(F.col("costcenterid").isNull(), F.col("parentid"))
    )
    is_resolved = F.col("top_costcenterid").isNotNull()
    return climb(rerooted_nodes, from_top=["costcenterid"]).select(
        F.col("id").alias("employee_id"),
        F.col("top_costcenterid").alias("costcenterid"),
        F.when(is_resolved, F.col("top_id")).alias("source_id"),
        F.when(is_resolved, F.col("steps")).alias("distance"),
    )


def find_lowest_common_costcenters(employees: DataFrame, tree: DataFrame) -> DataFrame:
    """Find the lowest common ancestor of each employee's and their manager's directly assigned cost centers."""
    assigned = employees.where(F.col("costcenterid").isNotNull()).select(
        "employee_id", "manager_id", "costcenterid"
    )
    managers = assigned.select("employee_id", "costcenterid").toDF(
        "manager_id", "manager_costcenterid"
    )
    pairs = skew_join(assigned, managers, "manager_id").drop("manager_id")
    common_ancestors = lowest_common_ancestors(
        tree, pairs, "costcenterid", "manager_costcenterid"
    )
    return common_ancestors.select("employee_id", "common_id", "steps_up", "steps_down")


def compute_cost_per_head(
    tree: DataFrame, costs: DataFrame, employees: DataFrame, year: int
) -> DataFrame:
    """Current heads, their payroll and one year's costs at or below every cost center."""
    active_employees = employees.where(F.col("left_on").isNull()).select(
        "costcenterid", F.lit(1).alias("heads"), cents("salary").alias("payroll_cents")
    )
    year_costs = costs.where(
        F.col("date").between(date(year, 1, 1), date(year, 12, 31))
    )
    facts = active_employees.unionByName(
        year_costs.select("costcenterid", cents().alias("cost_cents")), True
    )
    metric_cols = ("heads", "payroll_cents", "cost_cents")
    return (
        explode_to_ancestors(
            tree, own_totals(facts, {name: name for name in metric_cols}), "left"
        )
        .groupBy(F.col("ancestor_id").alias("id"))
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
        .withColumn("cents_per_head", F.try_divide("cost_cents", "heads"))
    )


def _fill_missing_months(
    manager_totals: DataFrame,
    metric_cols: list[str],
    start_month: Column,
    end_month: Column,
) -> DataFrame:
    """Return each manager's metrics for every month from ``start_month`` through ``end_month``, zero-filling gaps."""
    metrics_by_month = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct(*metric_cols)))
    ).alias("by_month")
    months = F.explode(
        F.sequence(
            start_month, F.greatest(start_month, end_month), F.expr("INTERVAL 1 MONTH")
        )
    )
    manager_months = (
        manager_totals.groupBy("employee_id")
        .agg(metrics_by_month)
        .withColumn("month", months)
        .where(F.col("month") <= end_month)
    )
    metrics = F.try_element_at("by_month", "month")
    return manager_months.select(
        "employee_id",
        "month",
        *(F.coalesce(metrics[name], F.lit(0)).alias(name) for name in metric_cols),
    )


def _build_org_nodes(employees: DataFrame, *columns: str) -> DataFrame:
    return as_nodes(
        employees.select("employee_id", "manager_id", *columns),
        "employee_id",
        "manager_id",
    )
