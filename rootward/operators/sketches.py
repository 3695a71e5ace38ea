"""Approximate rollups of non-additive measures using mergeable sketches.

Facts are pre-aggregated into sketches, so only one small sketch per node is propagated to its ancestors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.operators.rollup import DEFAULT_JOIN_KEY, explode_to_ancestors
from rootward.scale.scratch import checkpoint_observing
from rootward.scale.sizes import materialize_if_needed
from rootward.scale.skew import skew_join

# 2^13 registers give a standard error of about 1.2%.
HLL_PRECISION = 13

# A KLL sketch of this size has a rank error below 0.3% across all ranks, with 99% confidence.
KLL_SIZE = 1024


def estimate_distinct_counts(
    paths: DataFrame, facts: DataFrame, column: str, key: str = DEFAULT_JOIN_KEY
) -> DataFrame:
    """Return an ``estimate`` of the number of distinct non-null ``column`` values at or below each ``ancestor_id``."""
    sketch = F.hll_sketch_agg(F.xxhash64("value"), HLL_PRECISION).alias("sketch")
    values = facts.select(F.col(key).alias("id"), F.col(column).alias("value")).dropna()
    by_ancestor = explode_to_ancestors(paths, values.groupBy("id").agg(sketch)).groupBy(
        "ancestor_id"
    )
    return by_ancestor.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")
    )


def estimate_quantiles(
    paths: DataFrame,
    facts: DataFrame,
    value: Column,
    ranks: Mapping[str, float],
    key: str = DEFAULT_JOIN_KEY,
) -> DataFrame:
    """Estimate quantiles of the non-null integer values at or below each ``ancestor_id``.

    ``ranks`` maps output column names to ranks between 0 and 1. Each estimate is one of the input values.
    The ``values`` column holds their exact count.
    """
    values = facts.select(F.col(key).alias("id"), value.alias("value")).dropna()
    node_sketches = values.groupBy("id").agg(
        F.kll_sketch_agg_bigint("value", KLL_SIZE).alias("sketch")
    )
    merged = (
        explode_to_ancestors(paths, node_sketches)
        .groupBy("ancestor_id")
        .agg(F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"))
    )
    estimates = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in ranks.items()
    )
    return merged.select(
        "ancestor_id", F.kll_sketch_get_n_bigint("sketch").alias("values"), *estimates
    )


def estimate_descendant_counts(nodes: DataFrame) -> DataFrame:
    """Return the exact number of ``children`` and an ``estimate`` of the distinct descendants of each non-leaf ``id``.

    ``nodes`` must hold distinct edges without nulls. Multi-parent nodes and cycles are supported, and
    ancestor-descendant pairs are never materialized. Each node starts with a sketch of its children's ids and
    merges in their sketches on every iteration (Boldi, Rosa and Vigna, "HyperANF", 2011). It leaves the active
    set once all its children have. Cycles iterate until no sketch changes, which is detected exactly by
    comparing the serialized theta sketches.
    """
    edges = materialize_if_needed(nodes.select("id", "parentid"))
    initial_sketches = edges.groupBy("parentid").agg(
        F.count("*"), F.theta_sketch_agg(F.xxhash64("id"))
    )
    active = initial_sketches.toDF("id", "children", "sketch")
    finished = active.limit(0)
    merged_sketch = F.theta_union_agg("sketch")
    previous_sketch = F.max(F.when(F.col("children").isNotNull(), F.col("sketch")))
    aggregates = [
        F.max("children").alias("children"),
        merged_sketch.alias("sketch"),
        (merged_sketch != previous_sketch).alias("grown"),
    ]
    while True:
        child_sketches = skew_join(edges, active, "id").select(
            F.col("parentid").alias("id"), "sketch"
        )
        by_node = active.unionByName(child_sketches, allowMissingColumns=True).groupBy(
            "id"
        )
        state, metrics = checkpoint_observing(
            by_node.agg(*aggregates, (F.count("*") > 1).alias("active")),
            grown=F.count_if("grown"),
        )
        if not metrics["grown"]:
            all_sketches = finished.unionByName(state.select(*finished.columns))
            return all_sketches.select(
                "id", "children", F.theta_sketch_estimate("sketch").alias("estimate")
            )
        active = state.where("active").select(*finished.columns)
        finished = finished.unionByName(
            state.where(~F.col("active")).select(*finished.columns)
        )
