"""Repair an invalid adjacency list into a valid tree in which every posting rolls up exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.analytics.costs import posting_measures
from rootward.analytics.quality import fuzzy_match_ids, find_orphan_rows
from rootward.errors import DataError
from rootward.functions.values import sum_or_zero
from rootward.jobs.hierarchy import materialize_paths
from rootward.operators.loops import loop_members
from rootward.operators.rollup import own_totals, sums
from rootward.operators.tree import deduplicate_nodes, aggregate_subtrees
from rootward.scale.scratch import checkpoint, releasing_scratch
from rootward.sources.warehouse import Warehouse

UNASSIGNED = "UNASSIGNED"
REPAIRED = "costcenter_repaired"
REPAIR_REPORT = "repair_report"


@releasing_scratch()
def repair_hierarchy(
    warehouse: Warehouse, nodes: DataFrame, costs: DataFrame
) -> DataFrame:
    """Write the output of :func:`repair_links` and its paths, and reconcile the root totals against the postings.

    Returns each id with its ``parentid``, ``action`` and ``depth``, and its subtree's posting count and total cents.
    """
    node_totals = checkpoint(
        own_totals(costs.fillna(UNASSIGNED, "costcenterid"), posting_measures())
    )
    links_table = warehouse.staging(REPAIRED)
    report_table = warehouse.final(REPAIR_REPORT)
    links_table.replace(repair_links(nodes, node_totals.select("id")))
    tree = materialize_paths(warehouse, links_table.read().drop("action"))
    subtree_totals = aggregate_subtrees(
        tree,
        node_totals,
        sum_or_zero("postings").alias("postings"),
        *sums(["total_cents"]),
    )
    report_df = subtree_totals.join(links_table.read().select("id", "action"), "id")
    report_table.replace(
        report_df.select("id", "parentid", "action", "depth", "postings", "total_cents")
    )

    roots = report_table.read().where(F.col("depth") == 1)
    expected, actual = (
        df.agg(sum_or_zero("postings"), F.sum("total_cents")).first()
        for df in (node_totals, roots)
    )
    if expected != actual:
        raise DataError(
            f"The repaired roots hold {tuple(actual)} postings and cents instead of {tuple(expected)}."
        )
    return report_table.read()


def repair_links(nodes: DataFrame, posted_ids: DataFrame) -> DataFrame:
    """Return one row per id in either input, each reachable from a root, with the repair ``action`` applied to it.

    Duplicate ids keep their smallest parent (``kept``). An unknown parent is replaced by its unique fuzzy match
    (``relinked``), or otherwise by the synthetic root ``UNASSIGNED`` (``orphan``). That root also becomes the parent
    of the smallest id in each cycle (``loop_cut``) and of ids that appear only in postings (``added``).
    """
    nodes = checkpoint(deduplicate_nodes(nodes.select("id", "name", "parentid")))
    if not nodes.where(F.col("id") == UNASSIGNED).isEmpty():
        raise DataError(
            f"The id {UNASSIGNED} is reserved for the repair, but the hierarchy uses it."
        )
    orphans = fuzzy_match_ids(find_orphan_rows(nodes), "parentid", nodes.select("id"))
    action = F.when(F.col("suggested_id").isNull(), "orphan").otherwise("relinked")
    relinked_nodes = _reparent_nodes(
        nodes.withColumn("action", F.lit("kept")),
        orphans,
        F.col("suggested_id"),
        action,
    )
    cycle_min_nodes = loop_members(relinked_nodes).where(
        F.col("id") == F.col("loop_id")
    )
    acyclic_nodes = _reparent_nodes(
        relinked_nodes, cycle_min_nodes, F.lit(None), F.lit("loop_cut")
    )

    root = nodes.sparkSession.range(1).select(F.lit(UNASSIGNED).alias("id"))
    missing_ids = root.union(
        posted_ids.join(nodes, "id", "left_anti").where(F.col("id") != UNASSIGNED)
    )
    added_nodes = missing_ids.withColumns(
        {
            "parentid": F.when(F.col("id") != UNASSIGNED, UNASSIGNED),
            "action": F.lit("added"),
        }
    )
    return acyclic_nodes.unionByName(added_nodes, allowMissingColumns=True)


def _reparent_nodes(
    nodes: DataFrame, nodes_to_move: DataFrame, new_parent: Column, action: Column
) -> DataFrame:
    """Return ``nodes`` with ``nodes_to_move`` reparented to ``new_parent``, or to ``UNASSIGNED`` where it is null."""
    updates = nodes_to_move.select(
        "id",
        F.coalesce(new_parent, F.lit(UNASSIGNED)).alias("new_parent"),
        action.alias("new_action"),
    )
    updated_columns = {
        "parentid": F.coalesce("new_parent", "parentid"),
        "action": F.coalesce("new_action", "action"),
    }
    return checkpoint(
        nodes.join(updates, "id", "left")
        .withColumns(updated_columns)
        .select(*nodes.columns)
    )
