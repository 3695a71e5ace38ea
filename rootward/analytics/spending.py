"""Spending distribution reports over a tree. These require one path per id; see ``operators.tree``."""

from __future__ import annotations

import math
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rootward.functions.values import cents, sum_or_zero
from rootward.operators.climb import climb
from rootward.operators.rollup import explode_to_ancestors, own_totals
from rootward.operators.tree import deduplicate_nodes, aggregate_subtrees
from rootward.operators.walk import edge_col, propagate_topologically, traverse
from rootward.scale.ranking import with_group_row_number
from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import measured
from rootward.scale.skew import skew_join


def share_of_parent(tree: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute each subtree's share of its parent and root totals, and its rank among siblings."""
    direct_costs = own_totals(costs, {"cents": cents()})
    totals = checkpoint(
        aggregate_subtrees(
            tree, direct_costs, sum_or_zero("cents").alias("total_cents")
        )
    )
    root_totals = totals.where(F.col("depth") == 1).select(
        "root_id", F.col("total_cents").alias("root_cents")
    )
    parent_totals = totals.select(
        F.col("id").alias("parentid"), F.col("total_cents").alias("parent_cents")
    )
    shares = skew_join(
        skew_join(totals, measured(root_totals), "root_id"),
        parent_totals,
        "parentid",
        "left",
    ).select(
        "id",
        "parentid",
        "total_cents",
        F.try_divide("total_cents", "parent_cents").alias("parent_share"),
        F.try_divide("total_cents", "root_cents").alias("root_share"),
    )
    return with_group_row_number(
        shares,
        "sibling_rank",
        [F.desc("total_cents")],
        within=["parentid"],
        ties=["total_cents"],
    )


def rank_top_spenders(tree: DataFrame, costs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` descendants of each group by direct cost.

    Spark also applies the rank limit before the shuffle, so even the root's window partition receives
    only ``top_n`` rows from each task.
    """
    direct_costs = own_totals(
        costs.where(F.col("amount").isNotNull()), {"own_cents": cents()}
    )
    rank_window = Window.partitionBy("ancestor_id").orderBy(F.desc("own_cents"), "id")
    return (
        explode_to_ancestors(tree, direct_costs)
        .where(F.col("distance") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("ancestor_id", F.col("place").cast("long"), "id", "own_cents")
    )


def allocate_to_leaves(nodes: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute each leaf's full cost by splitting every group's direct and allocated costs evenly among its children."""
    edges = deduplicate_nodes(nodes.select("id", "parentid"))
    child_counts = edges.groupBy(F.col("parentid").alias("id")).agg(
        F.count("*").alias("children")
    )
    node_metrics = checkpoint(
        edges.join(child_counts, "id", "left")
        .join(own_totals(costs, {"own_cents": cents()}), "id", "left")
        .fillna(0, ["children", "own_cents"])
    )
    full_cents = F.col("own_cents") + F.col("received_cents")
    roots = (
        node_metrics.where(F.col("parentid").isNull())
        .drop("parentid")
        .withColumn("received_cents", F.lit(0.0))
    )
    advance = {column: edge_col(column) for column in ("id", "children", "own_cents")}
    advance["received_cents"] = full_cents / F.col("children")
    allocated = traverse(
        roots, node_metrics, at="id", source="parentid", advance=advance
    )
    leaves = allocated.where(F.col("children") == 0)
    return leaves.select(
        "id", "own_cents", "received_cents", full_cents.alias("full_cents")
    )


def find_heavy_hitters(
    tree: DataFrame, costs: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find nodes with at least ``min_share`` of total spending after excluding descendant heavy hitters.

    These are the hierarchical heavy hitters of Cormode et al. (2003). Only nodes whose subtree total
    reaches the threshold are candidates. There are at most ``1 / min_share`` candidates per level, and the
    bottom-up pass runs only on them.
    """
    direct_costs = own_totals(costs.where(F.col("amount") > 0), {"cents": cents()})
    totals = checkpoint(
        aggregate_subtrees(tree, direct_costs, F.sum("cents").alias("total_cents"))
    )
    grand_total = (
        totals.where(F.col("depth") == 1).agg(sum_or_zero("total_cents")).first()[0]
    )
    threshold = max(math.ceil(grand_total * min_share), 1)
    candidates = checkpoint(totals.where(F.col("total_cents") >= threshold))
    residual = F.col("total_cents") - F.col("claimed")
    propagated = propagate_topologically(
        candidates.select(
            "id", "depth", "total_cents", F.lit(0).cast("long").alias("claimed")
        ),
        candidates.select("id", "parentid"),
        at="id",
        source="id",
        target="parentid",
        send={
            "claimed": F.when(residual >= threshold, F.col("total_cents")).otherwise(
                F.col("claimed")
            )
        },
        combine={"claimed": F.sum},
    )
    return propagated.where(residual >= threshold).select(
        "id", "depth", residual.alias("residual_cents"), "total_cents"
    )


def explain_cost_change(
    tree: DataFrame, costs: DataFrame, old_year: int, new_year: int
) -> DataFrame:
    """Return each group's cost change, the child that changed most, and the leaf reached by following such children."""
    year = F.year("date")
    signed_cents = F.when(year == new_year, cents()).otherwise(-cents())
    direct_changes = own_totals(
        costs.where(year.isin(old_year, new_year)), {"cents": signed_cents}
    )
    changes = checkpoint(
        aggregate_subtrees(
            tree, direct_changes, sum_or_zero("cents").alias("change_cents")
        )
    )
    driver_child = F.min(F.struct(-F.abs("change_cents"), F.col("id").alias("child")))[
        "child"
    ]
    driver_edges = changes.groupBy("parentid").agg(driver_child).toDF("id", "parentid")
    pointers = changes.select("id", "change_cents").join(driver_edges, "id", "left")
    return (
        climb(pointers, from_top=["change_cents"])
        .where(F.col("steps") > 0)
        .select("id", "change_cents", "parentid", "top_id", "top_change_cents")
        .toDF("id", "change_cents", "driver_id", "leaf_id", "leaf_change_cents")
    )


def find_dormant_subtrees(tree: DataFrame, costs: DataFrame, since: date) -> DataFrame:
    """Find the maximal subtrees with no postings on or after ``since``."""
    last_posting_dates = costs.groupBy(F.col("costcenterid").alias("id")).agg(
        F.max("date").alias("last_posted")
    )
    subtree_stats = aggregate_subtrees(
        tree,
        last_posting_dates,
        F.count("*").alias("costcenters"),
        F.max("last_posted").alias("last_posted"),
    )
    dormant = checkpoint(
        subtree_stats.where(
            F.col("last_posted").isNull() | (F.col("last_posted") < since)
        )
    )
    dormant_roots = skew_join(
        dormant, dormant.select(F.col("id").alias("parentid")), "parentid", "left_anti"
    )
    return dormant_roots.select("id", "costcenters", "last_posted")
