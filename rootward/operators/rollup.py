"""Filter and aggregate facts over the subtrees of a hierarchy.

A fact references its node through the join key column ``key`` and counts once for every path that ends at that node.
Facts on unknown or unreachable nodes are excluded. Sums ignore nulls and are null if there are no non-null values.

Facts are pre-aggregated per node before joining. Only partial sums of the fact table are therefore shuffled,
and a node that holds most of the facts does not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN
from rootward.operators.paths import closure, subtree
from rootward.scale.sizes import fits_broadcast, measured
from rootward.scale.skew import skew_join

DEFAULT_JOIN_KEY = "costcenterid"

Measures = Mapping[str, Column | str]
"""Columns or expressions to sum, keyed by output column name. Use ``{"rows": F.lit(1)}`` for a row count."""


def sums(columns: Sequence[str] | Measures) -> list[Column]:
    """Build a sum aggregate for each partial-sum column, preserving its name."""
    return [F.sum(column).alias(column) for column in columns]


def own_totals(
    facts: DataFrame,
    measures: Measures,
    key: str = DEFAULT_JOIN_KEY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the facts posted directly to each ``id``, additionally grouped by the ``by`` columns."""
    aggregates = (F.sum(measure).alias(name) for name, measure in measures.items())
    return facts.groupBy(F.col(key).alias("id"), *by).agg(*aggregates)


def explode_to_ancestors(
    paths: DataFrame, node_values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Explode each row of ``node_values`` into one row per ancestor, as in :func:`~.paths.closure`.

    With ``how="left"``, nodes missing from ``node_values`` are included with nulls.
    """
    return closure(skew_join(paths.select("id", PATH_COLUMN), node_values, "id", how))


def facts_under(
    paths: DataFrame,
    facts: DataFrame,
    node_id: Any,
    include_self: bool = False,
    key: str = DEFAULT_JOIN_KEY,
) -> DataFrame:
    """Return the fact rows below ``node_id``, with only the fact table's columns."""
    return skew_join(
        facts, _subtree_ids(paths, node_id, include_self, key), key
    ).select(*facts.columns)


def total_under(
    paths: DataFrame,
    facts: DataFrame,
    node_id: Any,
    measures: Measures,
    include_self: bool = False,
    key: str = DEFAULT_JOIN_KEY,
) -> DataFrame:
    """Sum the measures over :func:`facts_under`. The result always has exactly one row."""
    return _subtree_partial_sums(
        paths, facts, node_id, measures, include_self, key
    ).agg(*sums(measures))


def rollup(
    paths: DataFrame,
    facts: DataFrame,
    measures: Measures,
    key: str = DEFAULT_JOIN_KEY,
    by: Sequence[str] = (),
    only: Any = None,
) -> DataFrame:
    """Sum the measures over each subtree that has facts, grouped by ``ancestor_id`` and the ``by`` columns.

    If ``only`` is given, compute the result for that node alone, using just its subtree.
    """
    if only is None:
        partial_sums = explode_to_ancestors(paths, own_totals(facts, measures, key, by))
    else:
        ancestor_id = F.lit(only).cast(paths.schema["id"].dataType)
        partial_sums = _subtree_partial_sums(
            paths, facts, only, measures, True, key, by
        ).withColumn("ancestor_id", ancestor_id)
    return partial_sums.groupBy("ancestor_id", *by).agg(*sums(measures))


def _subtree_ids(
    paths: DataFrame, node_id: Any, include_self: bool, output_column: str
) -> DataFrame:
    return measured(
        subtree(paths, node_id, include_self).select(F.col("id").alias(output_column))
    )


def _subtree_partial_sums(
    paths: DataFrame,
    facts: DataFrame,
    node_id: Any,
    measures: Measures,
    include_self: bool,
    key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return rows whose ``measures`` columns sum to the subtree's totals."""
    subtree_ids = _subtree_ids(paths, node_id, include_self, key)
    if fits_broadcast(subtree_ids):
        measure_exprs = (
            (F.col(value) if isinstance(value, str) else value).alias(name)
            for name, value in measures.items()
        )
        return facts.join(F.broadcast(subtree_ids), key).select(*by, *measure_exprs)
    return skew_join(subtree_ids.toDF("id"), own_totals(facts, measures, key, by), "id")
