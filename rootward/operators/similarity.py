"""Exact Jaccard set-similarity self-join using prefix filtering (Chaudhuri, Ganti and Kaushik, 2006)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import measured, materialize_if_needed
from rootward.scale.skew import skew_join


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of sets ``id_a < id_b`` whose Jaccard similarity is at least ``threshold``.

    ``members`` holds distinct ``(id, element)`` rows. Each pair has ``size_a``, ``size_b`` and the number of
    ``shared`` elements. With every set sorted by ascending element frequency, two similar sets must overlap within
    a short prefix of each. Only prefixes are joined, so frequent elements outside them generate no candidate pairs,
    though they still count during verification.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    members, (numerator, denominator) = (
        materialize_if_needed(members),
        threshold.as_integer_ratio(),
    )
    frequencies = measured(members.groupBy("element").agg(F.count("*").alias("uses")))
    sorted_elements = F.sort_array(F.collect_list(F.struct("uses", "element")))[
        "element"
    ].alias("elements")
    sets = checkpoint(
        skew_join(members, frequencies, "element")
        .groupBy("id")
        .agg(F.count("*").alias("size"), sorted_elements)
    )

    prefix = F.slice(
        "elements", 1, F.expr(f"size * {denominator - numerator} div {denominator} + 1")
    )
    prefix_index = sets.select("id", "size", F.posexplode(prefix))
    left, right = (
        prefix_index.toDF(f"id_{side}", f"size_{side}", f"skipped_{side}", "element")
        for side in "ab"
    )
    total_size = F.col("size_a") + F.col("size_b")
    # Positional filter: the overlap is bounded by the shorter suffix starting at the first shared element.
    max_overlap = F.least(
        F.col("size_a") - F.col("skipped_a"), F.col("size_b") - F.col("skipped_b")
    )
    is_candidate = (F.col("id_a") < F.col("id_b")) & (
        denominator * max_overlap >= numerator * (total_size - max_overlap)
    )
    candidates = (
        skew_join(left, right, "element")
        .where(is_candidate)
        .select("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        candidates = skew_join(
            candidates,
            sets.toDF(f"id_{side}", f"size_{side}", f"elements_{side}"),
            f"id_{side}",
        )
    overlap = (
        F.size(F.array_intersect("elements_a", "elements_b"))
        .cast("long")
        .alias("shared")
    )
    scored_pairs = candidates.select("id_a", "id_b", "size_a", "size_b", overlap)
    return scored_pairs.where(
        denominator * F.col("shared") >= numerator * (total_size - F.col("shared"))
    )
