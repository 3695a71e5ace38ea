"""Reciprocal allocation of management costs between cost centers, including cyclic charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.functions.values import cents, sum_or_zero
from rootward.operators.walk import edge_col, spread
from rootward.scale.scratch import checkpoint
from rootward.scale.skew import skew_join

# Convergence tolerance: charges below this many cents are not propagated.
NEGLIGIBLE_CENTS = 1e-10


def settle_costs(costs: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute each cost center's ``own_cents``, ``gross_cents`` (with incoming charges) and retained ``final_cents``.

    A center supplies one unit to itself per active employee, and one to another center per employee there who
    reports to its staff. Gross costs are allocated in proportion to those units. A center without staff retains
    all its costs.

    Charges are propagated until convergence, which solves the equations for all centers at once. No center receives
    more units than it supplies to itself, so asymptotically each iteration at least halves the unallocated amount.
    """
    active_employees = employees.where(F.col("left_on").isNull()).dropna(
        subset="costcenterid"
    )
    managers = active_employees.select(
        F.col("employee_id").alias("manager_id"),
        F.col("costcenterid").alias("supplier"),
    )
    reporting_lines = skew_join(
        active_employees.select("manager_id", "costcenterid"), managers, "manager_id"
    )
    supplied_units = checkpoint(
        reporting_lines.where("supplier <> costcenterid")
        .groupBy("supplier", "costcenterid")
        .count()
    )
    entries = (
        costs.dropna(subset="costcenterid")
        .select("costcenterid", cents().alias("own_cents"))
        .unionByName(
            active_employees.select("costcenterid", F.lit(1).alias("kept_units")), True
        )
        .unionByName(
            supplied_units.select("supplier", "count").toDF(
                "costcenterid", "charged_units"
            ),
            True,
        )
    )
    center_totals = checkpoint(
        entries.groupBy("costcenterid").agg(
            *(sum_or_zero(c).alias(c) for c in entries.columns[1:])
        )
    )
    total_units = F.col("kept_units") + F.col("charged_units")
    allocation_edges = skew_join(
        supplied_units,
        center_totals.select(
            F.col("costcenterid").alias("supplier"), total_units.alias("of")
        ),
        "supplier",
    )
    charge = F.col("gross_cents") * edge_col("count") / edge_col("of")
    gross_costs = spread(
        center_totals.select(
            "costcenterid", F.col("own_cents").cast("double").alias("gross_cents")
        ),
        allocation_edges,
        at="costcenterid",
        source="supplier",
        advance={"costcenterid": edge_col("costcenterid"), "gross_cents": charge},
        combine={"gross_cents": F.sum},
        where=F.abs(charge) >= NEGLIGIBLE_CENTS,
    )
    final_cents = F.col("gross_cents") * F.coalesce(
        F.try_divide("kept_units", total_units), F.lit(1)
    )
    settled = center_totals.join(gross_costs, "costcenterid")
    return settled.select(
        "costcenterid", "own_cents", "gross_cents", final_cents.alias("final_cents")
    )
