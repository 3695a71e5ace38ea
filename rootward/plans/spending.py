"""Spend analysis reports for the cost center tree."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rootward.analytics import spending
from rootward.plans.inputs import read_costs, read_nodes, load_tree

ACTIVE_SINCE = date(2025, 7, 1)


def share_of_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subtree's share of its parent and root totals, and its rank among siblings."""
    return spending.share_of_parent(
        load_tree(spark, data_dir), read_costs(spark, data_dir)
    )


def top_spenders_under_node(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` descendants of each group, ranked by direct spend."""
    return spending.rank_top_spenders(
        load_tree(spark, data_dir), read_costs(spark, data_dir), places
    )


def allocate_to_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate root and group costs down the tree and return each leaf's fully loaded cost."""
    return spending.allocate_to_leaves(
        read_nodes(spark, data_dir), read_costs(spark, data_dir)
    )


def cost_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchical heavy hitters: the most specific nodes that account for at least 0.1% of total spend."""
    return spending.find_heavy_hitters(
        load_tree(spark, data_dir), read_costs(spark, data_dir)
    )


def explain_yearly_change(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Find the branch with the largest year-over-year cost change under each group."""
    return spending.explain_cost_change(
        load_tree(spark, data_dir), read_costs(spark, data_dir), year - 1, year
    )


def dormant_subtrees(
    spark: SparkSession, data_dir: str, since: date = ACTIVE_SINCE
) -> DataFrame:
    """Find the maximal subtrees with no postings on or after ``since``, as candidates for closure."""
    return spending.find_dormant_subtrees(
        load_tree(spark, data_dir), read_costs(spark, data_dir), since
    )
