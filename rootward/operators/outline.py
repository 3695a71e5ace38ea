"""Outline (preorder) numbering, where each subtree is a contiguous range, and rollups as differences of running totals.

Paths are sorted lexicographically by id, so each precedes its descendants. Paths are never exploded, so the row count
of every step is linear in the number of paths, regardless of hierarchy depth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from rootward.functions.paths import PATH_COLUMN, depth
from rootward.functions.values import coalesce_zero
from rootward.operators.rollup import DEFAULT_JOIN_KEY, Measures, own_totals
from rootward.scale.ranking import (
    block_id_for,
    with_running_totals,
    with_global_row_number,
)
from rootward.scale.scratch import checkpoint
from rootward.scale.skew import skew_join

# Spark preserves this decimal scale in all arithmetic, regardless of magnitude.
_EXACT_SCALE = 6


def outline(paths: DataFrame) -> DataFrame:
    """Number the distinct paths in preorder and checkpoint the result.

    Each row has ``id``, ``hierarchy``, the number of identical ``paths``, and the range from ``position`` through
    ``last_position`` that covers the path and its descendants. Positions are consecutive and start at 1.
    A node with multiple parents has a range under each.
    """
    numbered = with_global_row_number(
        paths.groupBy("id", PATH_COLUMN).agg(F.count("*").alias("paths")),
        "position",
        [PATH_COLUMN],
    )
    return checkpoint(
        numbered.join(
            _compute_last_positions(
                numbered.select("position", depth().alias("depth"))
            ),
            "position",
        )
    )


def add_range_sums(ranges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add two sums per measure: ``<measure>_before`` over earlier positions, and ``total_<measure>`` over the range.

    ``ranges`` is an :func:`outline` with a non-null ``own_<measure>`` column for each measure.
    """
    running_columns = {f"_through_{measure}": f"own_{measure}" for measure in measures}
    running_totals = checkpoint(
        with_running_totals(checkpoint(ranges), "position", running_columns)
    )
    end_totals = running_totals.select(
        F.col("position").alias("last_position"),
        F.struct(*running_columns).alias("_end"),
    )
    new_columns = {}
    for measure, (running_column, own_column) in zip(measures, running_columns.items()):
        preceding_sum = F.col(running_column) - F.col(own_column)
        new_columns |= {
            f"{measure}_before": preceding_sum,
            f"total_{measure}": F.col("_end")[running_column] - preceding_sum,
        }
    return (
        running_totals.join(end_totals, "last_position")
        .withColumns(new_columns)
        .select(*ranges.columns, *new_columns)
    )


def rollup_by_ranges(
    outline_df: DataFrame,
    facts: DataFrame,
    measures: Measures,
    key: str = DEFAULT_JOIN_KEY,
) -> DataFrame:
    """Compute the same result as :func:`~rootward.operators.rollup.rollup` from an :func:`outline`, without reading paths.

    Use this for deep hierarchies. A difference of running totals is only exact for exact numeric types, so the
    measures must be integers, or decimals with a scale of at most six.
    """
    node_totals = own_totals(
        facts,
        {f"sum{index}": measure for index, measure in enumerate(measures.values())},
        key,
    )
    sum_columns = node_totals.columns[1:]
    for data_type in (node_totals.schema[name].dataType for name in sum_columns):
        if not (
            isinstance(data_type, LongType)
            or isinstance(data_type, DecimalType)
            and data_type.scale <= _EXACT_SCALE
        ):
            raise TypeError(
                f"Running totals of {data_type.simpleString()} would not be exact."
            )
    joined = skew_join(
        outline_df.drop(PATH_COLUMN),
        node_totals.withColumn("posted", F.lit(1)),
        "id",
        "left",
    )
    measure_exprs = {"posted": coalesce_zero("posted")}
    for name in sum_columns:
        measure_exprs |= {
            name: coalesce_zero(name) * F.col("paths"),
            f"has_{name}": F.isnotnull(name).cast("int"),
        }
    ranges = joined.select(
        "id",
        "position",
        "last_position",
        *(expr.alias(f"own_{name}") for name, expr in measure_exprs.items()),
    )
    aggregates = (
        F.sum(F.when(F.col(f"total_has_{name}") > 0, F.col(f"total_{name}")))
        for name in sum_columns
    )
    ranges_with_facts = add_range_sums(ranges, list(measure_exprs)).where(
        F.col("total_posted") > 0
    )
    return (
        ranges_with_facts.groupBy("id").agg(*aggregates).toDF("ancestor_id", *measures)
    )


def _compute_last_positions(depths: DataFrame) -> DataFrame:
    """Compute the ``last_position`` of each ``position`` using only the depths.

    Each row emits an open event at its own level. If the next row is no deeper, it also emits a close event at each
    level from the next row's to its own. Open and close events alternate within a level, so adjacent events form a pair.
    Most are matched within a block; each block leaves at most two per level to be matched across blocks.
    """
    position = F.col("position")
    # Copy each block's first row into the previous block so that lead() works across the boundary.
    block_ids = F.explode(
        F.array_distinct(F.array(block_id_for(position), block_id_for(position - 1)))
    )
    next_depth = F.lead("depth", default=1).over(
        Window.partitionBy("block").orderBy(position)
    )
    rows = (
        depths.withColumn("block", block_ids)
        .withColumn("next", next_depth)
        .where(F.col("block") == block_id_for(position))
    )
    closed_levels = F.when(
        F.col("next") <= F.col("depth"), F.sequence("next", "depth")
    ).otherwise(F.array())
    events = rows.select(
        "block",
        position,
        F.posexplode(F.concat(F.array("depth"), closed_levels)).alias(
            "closes", "level"
        ),
    )

    def match_events(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(*partition_columns, "level").orderBy(
            position, "closes"
        )
        matched_position = F.when(
            F.col("closes") > 0, F.lag(position).over(window)
        ).otherwise(F.lead(position).over(window))
        return df.withColumn("last_position", matched_position)

    block_matches = checkpoint(
        match_events(events, "block").where("closes = 0 OR last_position IS NULL")
    )
    pairs = block_matches.dropna(subset="last_position").union(
        match_events(block_matches.where(F.isnull("last_position")))
    )
    return pairs.where("closes = 0").select(position, "last_position")
