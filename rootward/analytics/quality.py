"""Data quality checks that explain missing paths and differences between roll-up totals and posted amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.functions.text import normalize_id
from rootward.functions.values import cents, month_start, coalesce_zero, sum_or_zero
from rootward.operators.climb import LOOP, MISSING_PARENT
from rootward.operators.loops import (
    loop_members,
    condense_cycles,
    to_component_ids,
    to_member_ids,
)
from rootward.operators.rollup import own_totals
from rootward.operators.walk import edge_col, spread
from rootward.scale.sizes import materialize_if_needed
from rootward.scale.skew import skew_join


def find_orphan_rows(nodes: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``parentid`` does not match any ``id``."""
    known_ids = nodes.select(F.col("id").alias("parentid")).distinct()
    return skew_join(
        nodes.where(F.col("parentid").isNotNull()), known_ids, "parentid", "left_anti"
    )


def validate_hierarchy(nodes: DataFrame) -> DataFrame:
    """Return one row per id and ``issue``, with the id's ``row_count``. The result is empty for a valid hierarchy."""
    variants = materialize_if_needed(
        nodes.groupBy("id", "name", "parentid").agg(F.count("*").alias("copies"))
    )
    known_ids = variants.select(
        F.col("id").alias("parentid"), F.lit(True).alias("known")
    ).distinct()
    checks = {
        "repeated_row": F.max("copies") > 1,
        "several_parents": _has_multiple_values("parentid"),
        "several_names": _has_multiple_values("name"),
        "missing_parent": F.count("parentid") > F.count("known"),
        "own_parent": F.bool_or(F.col("parentid") == F.col("id")),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(failed, issue) for issue, failed in checks.items()))
    )
    issues = F.when(F.col("id").isNull(), F.array(F.lit("null_id"))).otherwise(
        failed_checks
    )
    return (
        skew_join(variants, known_ids, "parentid", "left")
        .groupBy("id")
        .agg(issues.alias("issues"), F.sum("copies").alias("row_count"))
        .select("id", F.explode("issues").alias("issue"), "row_count")
    )


def find_unreachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the ids unreachable from any root, with the ``cause`` and the smallest upstream ``missing_parentid``.

    Every parent chain terminates at a root, a missing parent or a cycle. Each terminal node's status is
    propagated to all of its descendants.
    """
    nodes = nodes.select("id", "parentid").where(F.col("id").isNotNull())
    cycles = loop_members(nodes)
    terminal_nodes = (
        nodes.where(F.col("parentid").isNull())
        .select("id", F.lit(True).alias("rooted"))
        .unionByName(
            find_orphan_rows(nodes).withColumnRenamed("parentid", "missing_parentid"),
            True,
        )
        .unionByName(cycles.select("id", F.lit(True).alias("looped")), True)
    )
    propagated = spread(
        to_component_ids(terminal_nodes, cycles),
        condense_cycles(nodes, cycles),
        at="id",
        source="parentid",
        advance={"id": edge_col("id")},
        combine={"rooted": F.max, "missing_parentid": F.min, "looped": F.max},
    )
    unreachable = to_member_ids(propagated.where(F.col("rooted").isNull()), cycles)
    cause = F.when(F.col("looped"), LOOP).otherwise(MISSING_PARENT)
    return unreachable.select("id", cause.alias("cause"), "missing_parentid")


def find_unreachable_costs(nodes: DataFrame, costs: DataFrame) -> DataFrame:
    """Extend :func:`find_unreachable_nodes` with the ``postings`` and ``lost_cents`` missing from roll-ups."""
    node_totals = own_totals(costs, {"postings": F.lit(1), "lost_cents": cents()})
    return (
        find_unreachable_nodes(nodes)
        .join(node_totals, "id", "left")
        .fillna(0, ["postings"])
    )


def reconcile(nodes: DataFrame, paths: DataFrame, costs: DataFrame) -> DataFrame:
    """Compare posted amounts with the amounts a roll-up counts, per month and cost center ``status``."""
    id_occurrences = nodes.select("id", F.lit(0).alias("paths")).unionByName(
        paths.select("id", F.lit(1).alias("paths"))
    )
    path_counts = id_occurrences.groupBy("id").agg(F.sum("paths").alias("paths"))
    node_totals = own_totals(
        costs.withColumn("month", month_start()),
        {"postings": F.lit(1), "cents": cents()},
        by=["month"],
    )
    status = (
        F.when(F.col("id").isNull(), "no_costcenter")
        .when(F.col("paths").isNull(), "unknown")
        .when(F.col("paths") == 0, "unreachable")
        .when(F.col("paths") == 1, "one_path")
        .otherwise("several_paths")
    )
    return (
        node_totals.join(path_counts, "id", "left")
        .groupBy("month", status.alias("status"))
        .agg(
            F.sum("postings").alias("postings"),
            sum_or_zero("cents").alias("posted_cents"),
            sum_or_zero(F.col("cents") * F.col("paths")).alias("counted_cents"),
        )
    )


def repeated_postings(costs: DataFrame) -> DataFrame:
    """Return duplicate posting ids with their number of distinct ``variants`` and the cents added by exact duplicates."""
    variants = (
        costs.where(F.col("id").isNotNull())
        .groupBy(*costs.columns)
        .agg(F.count("*").alias("rows"))
    )
    return (
        variants.groupBy("id")
        .agg(
            F.sum("rows").alias("copies"),
            F.count("*").alias("variants"),
            sum_or_zero(cents() * (F.col("rows") - 1)).alias("surplus_cents"),
        )
        .where(F.col("copies") > 1)
    )


def fuzzy_match_ids(
    unmatched: DataFrame, column: str, known_ids: DataFrame
) -> DataFrame:
    """Add the number of distinct ``known_ids`` matching ``column`` after normalization, and ``suggested_id`` if unique."""
    candidates = known_ids.groupBy(normalize_id("id").alias("_loose")).agg(
        F.count("*").alias("candidates"),
        F.when(F.count("*") == 1, F.min("id")).alias("suggested_id"),
    )
    matched = skew_join(
        unmatched.withColumn("_loose", normalize_id(column)),
        candidates,
        "_loose",
        "left",
    )
    return matched.select(
        *unmatched.columns,
        coalesce_zero("candidates").alias("candidates"),
        "suggested_id",
    )


def suggest_id_repairs(nodes: DataFrame, costs: DataFrame) -> DataFrame:
    """Match unknown parent and cost center ids to known ids that differ only in case, padding or zeros."""

    def count_references(df: DataFrame, column: str) -> DataFrame:
        counts = df.select(F.col(column).alias("id")).dropna().groupBy("id").count()
        return counts.select(
            F.lit(column).alias("source"), "id", F.col("count").alias("row_count")
        )

    known_ids = nodes.select("id").dropna().distinct()
    references = count_references(nodes, "parentid").unionByName(
        count_references(costs, "costcenterid")
    )
    # Avoid an anti join: the optimizer could push it below the aggregation, where it would run on every posting.
    unmatched = references.join(
        known_ids.withColumn("known", F.lit(True)), "id", "left"
    ).where(F.col("known").isNull())
    broken_ids = unmatched.select("source", F.col("id").alias("broken_id"), "row_count")
    return fuzzy_match_ids(materialize_if_needed(broken_ids), "broken_id", known_ids)


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate expression that checks for more than one distinct value, counting null as a value."""
    is_partially_null = F.count(column).between(1, F.count("*") - 1)
    return is_partially_null | (F.min(column) != F.max(column))
