"""Build the flattened level table, ``(id, level1 .. levelN)``, that reporting tools expect, and compute its subtotals."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN, id_at_level, depth
from rootward.operators.paths import max_depth
from rootward.operators.rollup import DEFAULT_JOIN_KEY, Measures, own_totals, sums
from rootward.scale.skew import skew_join


def to_levels(
    paths: DataFrame,
    width: int | None = None,
    path: str = PATH_COLUMN,
    prefix: str = "level",
) -> DataFrame:
    """Flatten each path into one column per level, right-padded with nulls.

    ``width`` is the number of level columns. It defaults to the length of the longest path, with a minimum of 1.
    Passing it saves a scan. A path longer than ``width`` then fails the job instead of being truncated.
    """
    id_col = F.col("id")
    if width is None:
        width = max_depth(paths.select(F.col(path).alias(PATH_COLUMN))).first()[0] or 1
    else:
        depth_error = F.raise_error(F.lit(f"A path has more than {width} levels."))
        paths = paths.where(F.when(depth(path) > width, depth_error).otherwise(True))
    return paths.select(
        id_col,
        *(
            id_at_level(level, path).alias(f"{prefix}{level}")
            for level in range(1, width + 1)
        ),
    )


def get_level_columns(levels: DataFrame) -> list[str]:
    """Return the level column names of a level table, root first."""
    names = (
        column for column in levels.columns if re.fullmatch(r"level[0-9]+", column)
    )
    return sorted(names, key=lambda name: int(name.removeprefix("level")))


def from_levels(levels: DataFrame) -> DataFrame:
    """Convert a level table back to ``id`` and ``hierarchy``. This is the inverse of :func:`to_levels`."""
    return levels.select(
        "id", F.array_compact(F.array(*get_level_columns(levels))).alias(PATH_COLUMN)
    )


def extract_level_edges(levels: DataFrame) -> DataFrame:
    """Extract the distinct ``(id, parentid)`` edges from a level table, which only needs rows for the leaves.

    Each edge has the ``min_level`` and ``max_level`` at which it occurs, and ``leaf_rows``, the number of
    rows that contain it.
    """
    level_arrays = levels.select(F.array(*get_level_columns(levels)).alias("cells"))
    exploded = level_arrays.select(
        "*", F.posexplode("cells").alias("index", "id")
    ).dropna(subset="id")
    level = F.col("index").cast("long") + 1
    return exploded.groupBy(
        "id", F.get("cells", F.col("index") - 1).alias("parentid")
    ).agg(
        F.min(level).alias("min_level"),
        F.max(level).alias("max_level"),
        F.count("*").alias("leaf_rows"),
    )


def drilldown(
    levels: DataFrame, facts: DataFrame, measures: Measures, key: str = DEFAULT_JOIN_KEY
) -> DataFrame:
    """Sum the measures at each drill-down step: by level 1, by levels 1 and 2, and so on.

    ``hierarchy`` holds the path prefix and ``id`` its last element. Unlike a rollup by id, a node
    with two parents gets one row under each. Null padding produces no rows.
    """
    path_totals = skew_join(from_levels(levels), own_totals(facts, measures, key), "id")
    exploded = path_totals.withColumn(
        "_length", F.explode(F.sequence(F.lit(1), F.array_size(PATH_COLUMN)))
    )
    totals = exploded.groupBy(
        F.slice(PATH_COLUMN, 1, F.col("_length")).alias(PATH_COLUMN)
    ).agg(*sums(measures))
    return totals.select(
        F.element_at(PATH_COLUMN, -1).alias("id"), PATH_COLUMN, *measures
    )


def build_level_cube(
    paths: DataFrame,
    facts: DataFrame,
    measures: Measures,
    num_levels: int,
    periods: Sequence[str],
    key: str = DEFAULT_JOIN_KEY,
) -> DataFrame:
    """Compute subtotals for the first 0 to ``num_levels`` levels, crossed with each prefix of ``periods``.

    ``level_depth`` and ``period_depth`` give the number of grouped columns of each kind, which distinguishes
    subtotal nulls from padding. A path only contributes to the grouping sets that it is long enough for.
    """
    level_columns = [f"level{level}" for level in range(1, num_levels + 1)]
    top_levels = paths.select(
        "id",
        *(
            id_at_level(level).alias(name)
            for level, name in enumerate(level_columns, 1)
        ),
    )
    path_totals = skew_join(top_levels, own_totals(facts, measures, key, periods), "id")
    base_totals = path_totals.groupBy(*level_columns, *periods).agg(*sums(measures))
    grouping_sets = [
        [*level_columns[:n], *periods[:p]]
        for n in range(num_levels + 1)
        for p in range(len(periods) + 1)
    ]
    cube = base_totals.groupingSets(grouping_sets, *level_columns, *periods).agg(
        _grouping_depth(level_columns).alias("level_depth"),
        _grouping_depth(periods).alias("period_depth"),
        *sums(measures),
    )
    is_unpadded = F.col("level_depth") == F.array_size(
        F.array_compact(F.array(*level_columns))
    )
    return cube.where(is_unpadded).select(
        "level_depth", "period_depth", *level_columns, *periods, *measures
    )


def _grouping_depth(columns: Sequence[str]) -> Column:
    """Count how many of ``columns`` are in the current grouping set."""
    return sum((1 - F.grouping(column) for column in columns), F.lit(0)).cast("long")
