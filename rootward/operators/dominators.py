"""Compute dominators, the nodes on every path from the roots to a node, in a graph with shared nodes and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN
from rootward.scale.scratch import checkpoint, checkpoint_observing, release
from rootward.scale.skew import skew_join


def dominator_tree(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return one row per id reachable from a root, with its dominators (including itself) as ``hierarchy``.

    The paths form a tree in which a node's subtree is everything that becomes unreachable without it. ``nodes`` has one
    ``id`` and ``parentid`` row per edge, and ``roots`` has an ``id``. A root is dominated only by itself, even if it has parents.

    This is a fixed-point iteration: each node keeps the intersection of the paths that have reached it, and propagates
    it to its children whenever it shrinks. Paths are never enumerated, and the number of iterations is roughly the
    number of edges in the longest alternative path.
    """
    edges = checkpoint(nodes.select("id", "parentid").dropna().distinct())
    root_ids = roots.select("id").dropna().distinct()
    dominators = checkpoint(
        root_ids.withColumns({PATH_COLUMN: F.array("id"), "changed": F.lit(True)})
    )
    while True:
        frontier = dominators.where("changed").select(
            F.col("id").alias("parentid"), PATH_COLUMN
        )
        propagated = skew_join(edges, frontier, "parentid").select(
            "id", F.array_union(PATH_COLUMN, F.array("id")), F.lit(None)
        )
        paths = dominators.select(
            "id", PATH_COLUMN, F.size(PATH_COLUMN).alias("held")
        ).union(propagated)
        merged, metrics = checkpoint_observing(
            _intersect_paths(paths), changed=F.count_if("changed")
        )
        release(dominators)
        dominators = merged
        if not metrics.get("changed"):
            return dominators.drop("changed")


def _intersect_paths(paths: DataFrame) -> DataFrame:
    """Intersect each id's paths by counting members, so that no task collects all paths of a high-degree node."""
    member_counts = (
        paths.select("id", F.explode(PATH_COLUMN).alias("member"))
        .groupBy("id", "member")
        .count()
    )
    path_stats = paths.groupBy("id").agg(
        F.count("*").alias("count"),
        F.max("held").alias("held"),
        F.min(PATH_COLUMN).alias(PATH_COLUMN),
    )
    candidates = path_stats.select(
        "id", "count", "held", F.posexplode(PATH_COLUMN).alias("place", "member")
    )
    common_members = candidates.join(
        member_counts, ["id", "member", "count"], "left_semi"
    ).groupBy("id")
    ordered_members = F.sort_array(F.collect_list(F.struct("place", "member")))[
        "member"
    ]
    return common_members.agg(
        ordered_members.alias(PATH_COLUMN),
        (~F.count("*").eqNullSafe(F.max("held"))).alias("changed"),
    )
