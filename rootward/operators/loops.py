"""Cycle detection and cycle-safe aggregation over an adjacency list.

A loop is a strongly connected component (SCC) that contains a cycle: its nodes are all reachable from each other.
Node pairs within a component are never enumerated, so the work scales with the edge count regardless of cycle length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.operators.rollup import sums
from rootward.operators.walk import edge_col, spread
from rootward.scale.scratch import checkpoint, checkpoint_observing
from rootward.scale.sizes import fits_broadcast, is_estimated_small
from rootward.scale.skew import skew_join

# Steps per Spark job while the edges are small enough to broadcast.
TRIM_STEPS_PER_PASS = 5
LABEL_STEPS_PER_PASS = 4

# Trimming stops once a pass retains more than this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.9


def loop_members(nodes: DataFrame) -> DataFrame:
    """Return the ids that are their own ancestors, with ``loop_id`` (the smallest id in the SCC) and ``loop_size``.

    Dangling edges are trimmed first, which removes nearly all of a real hierarchy. Label propagation then
    assigns each remaining node its lowest-ranked ancestor and descendant. Nodes in the same SCC share both
    labels, so edges between nodes with different labels are dropped. An SCC is resolved when both labels
    are the same node. Unresolved edges, which are rare, go through another iteration.
    """
    edges = nodes.select("id", "parentid").dropna()
    members = edges.select("id", F.col("id").alias("above")).limit(0)
    is_resolved = F.col("above") == F.col("below")
    while (edges := _trim_edges(edges)) is not None:
        labels = _propagate_min_labels(edges)
        labelled_edges = skew_join(edges, labels, "id")
        matching_edges = skew_join(
            labelled_edges,
            labels.withColumnRenamed("id", "parentid"),
            ["parentid", "above", "below"],
        )
        matching_edges, metrics = checkpoint_observing(
            matching_edges, undecided=F.count_if(~is_resolved)
        )
        members = members.unionByName(
            matching_edges.where(is_resolved).select("id", "above")
        )
        if not metrics["undecided"]:
            break
        edges = matching_edges.where(~is_resolved).select("id", "parentid")
    members = members.distinct()
    components = members.groupBy("above").agg(
        F.min("id").alias("loop_id"), F.count("*").alias("loop_size")
    )
    return checkpoint(skew_join(members, components, "above").drop("above"))


def to_component_ids(df: DataFrame, loops: DataFrame, column: str = "id") -> DataFrame:
    """Replace each id in ``column`` that is part of a cycle with its ``loop_id``."""
    joined = skew_join(
        df, loops.select(F.col("id").alias(column), "loop_id"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("loop_id", column)).select(*df.columns)


def to_member_ids(df: DataFrame, loops: DataFrame) -> DataFrame:
    """Invert :func:`to_component_ids`: expand each component's row to one row per member, and add ``on_loop``."""
    component_rows = df.withColumnRenamed("id", "loop_id")
    member_rows = skew_join(
        loops.select("id", "loop_id"), component_rows, "loop_id"
    ).select(*df.columns)
    acyclic_rows = df.join(loops, "id", "left_anti")
    return member_rows.withColumn("on_loop", F.lit(True)).unionByName(
        acyclic_rows.withColumn("on_loop", F.lit(False))
    )


def condense_cycles(nodes: DataFrame, loops: DataFrame) -> DataFrame:
    """Contract each SCC to a single node and return the distinct edges of the resulting DAG."""
    edges = to_component_ids(
        to_component_ids(nodes.select("id", "parentid"), loops), loops, "parentid"
    )
    return edges.where(F.col("id") != F.col("parentid")).distinct()


def sum_over_reachable_nodes(nodes: DataFrame, node_totals: DataFrame) -> DataFrame:
    """Sum ``node_totals`` over each id and all its descendants, counting each node only once.

    ``node_totals`` has ``id`` and the columns to sum. Multi-parent nodes and cycles are supported; ``on_loop``
    flags cycle members in the result.

    Values that have only passed through single-parent nodes cannot be double-counted, so they are summed as
    they propagate upward. On leaving a multi-parent node they are tagged with a deduplication key, ``parcel``,
    and rows with the same key count once wherever they converge. A graph that is nearly a tree needs few keys.
    """
    measures = [column for column in node_totals.columns if column != "id"]
    loops = loop_members(nodes)
    edges = checkpoint(condense_cycles(nodes, loops))
    multi_parent_nodes = (
        edges.groupBy("id").agg((F.count("*") > 1).alias("forks")).where("forks")
    )
    dedup_key = F.struct("id", "step")
    seed = (
        to_component_ids(node_totals, loops)
        .withColumn("step", F.lit(0))
        .withColumn("parcel", F.when(F.lit(False), dedup_key))
    )

    def sum_or_deduplicate(column: str) -> Column:
        return F.when(F.col("parcel").isNull(), F.sum(column)).otherwise(F.max(column))

    propagated = spread(
        seed,
        skew_join(edges, multi_parent_nodes, "id", "left"),
        at="id",
        source="id",
        advance={
            "id": edge_col("parentid"),
            "step": F.col("step") + 1,
            "parcel": F.coalesce("parcel", F.when(edge_col("forks"), dedup_key)),
        },
        combine={"step": F.max, **dict.fromkeys(measures, sum_or_deduplicate)},
    )
    return to_member_ids(propagated.groupBy("id").agg(*sums(measures)), loops)


def _trim_edges(edges: DataFrame) -> DataFrame | None:
    """Drop edges near the end of a chain until a pass removes too few. Return None if no edges remain.

    A large table has its leaves trimmed on each pass. A table small enough to broadcast has several levels
    trimmed from both ends in one final pass.
    """
    previous_count = None
    while True:
        can_broadcast = fits_broadcast(edges)
        if can_broadcast:
            remaining = edges.join(
                _multi_hop_endpoints(edges, "id", "parentid"), "id", "left_semi"
            )
            remaining = remaining.join(
                _multi_hop_endpoints(edges, "parentid", "id"), "parentid", "left_semi"
            ).distinct()
        else:
            remaining = skew_join(
                edges,
                edges.select(F.col("parentid").alias("id")).distinct(),
                "id",
                "left_semi",
            )
        edges, metrics = checkpoint_observing(remaining, links=F.count("*"))
        if not metrics["links"]:
            return None
        if can_broadcast or (
            previous_count and metrics["links"] > TRIM_RATIO_THRESHOLD * previous_count
        ):
            return edges
        previous_count = metrics["links"]


def _multi_hop_endpoints(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return the nodes reached by following ``TRIM_STEPS_PER_PASS`` edges from ``src`` to ``dst``, as column ``src``."""
    frontier = edges.select(F.col(dst).alias(src))
    for _ in range(TRIM_STEPS_PER_PASS - 1):
        frontier = edges.join(frontier, src, "left_semi").select(F.col(dst).alias(src))
    return frontier


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each ``id`` with its lowest-ranked ancestor (``above``) and descendant (``below``), itself included.

    In each direction, a node takes the minimum label among its neighbours until convergence. Pointer jumping
    covers long chains in a few passes using two shortcuts: the node its label refers to, and a ``far`` node
    whose distance is multiplied on every pass. Ranks are hashes, so the ordering of the ids does not matter.
    """

    def make_hop(upward: bool, src: str, dst: str) -> Column:
        return F.struct(
            F.lit(upward).alias("upward"),
            F.col(src).alias("id"),
            F.col(dst).alias("next"),
        )

    edge_hops = [make_hop(True, "id", "parentid"), make_hop(False, "parentid", "id")]
    self_hops = [
        make_hop(upward, endpoint, endpoint)
        for upward in (True, False)
        for endpoint in ("id", "parentid")
    ]
    neighbours = edges.select(F.inline(F.array(*edge_hops, *self_hops)))
    is_self_hop = F.col("next") == F.col("id")
    labels = neighbours.groupBy("upward", "id").agg(
        F.min(
            F.struct(F.xxhash64("next").alias("rank"), F.col("next").alias("id"))
        ).alias("label"),
        F.coalesce(F.min(F.when(~is_self_hop, F.col("next"))), "id").alias("far"),
    )
    label_aggregates = [
        F.min("label").alias("label"),
        F.min(F.when(F.col("leap") == 1, F.col("far"))).alias("far"),
        (F.min("label") != F.min(F.when(is_self_hop, F.col("label")))).alias("changed"),
    ]
    while True:
        shortcuts = labels.select(
            "upward",
            "id",
            F.posexplode(F.array("label.id", "far")).alias("leap", "next"),
        )
        hops = neighbours.unionByName(shortcuts, allowMissingColumns=True)
        for _ in range(LABEL_STEPS_PER_PASS if is_estimated_small(hops) else 1):
            neighbour_labels = labels.select(
                "upward", F.col("id").alias("next"), "label", "far"
            )
            labels = (
                skew_join(hops, neighbour_labels, ["upward", "next"])
                .groupBy("upward", "id")
                .agg(*label_aggregates)
            )
        labels, metrics = checkpoint_observing(labels, changed=F.count_if("changed"))
        if not metrics["changed"]:
            return labels.groupBy("id").agg(
                F.max(F.when(F.col("upward"), F.col("label.id"))).alias("above"),
                F.max(F.when(~F.col("upward"), F.col("label.id"))).alias("below"),
            )
