"""Single-scan, non-recursive queries on a path table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN, depth, is_descendant_of


def max_depth(paths: DataFrame) -> DataFrame:
    """Return a single row with ``max_depth``, the length of the longest path, or null if there are no paths."""
    return paths.agg(F.max(depth()).alias("max_depth"))


def find_nodes(paths: DataFrame, name: str) -> DataFrame:
    """Return the paths of all nodes whose name matches exactly."""
    return paths.where(F.col("name") == name)


def closure(paths: DataFrame) -> DataFrame:
    """Explode the paths into a closure table with one row per path and ancestor, including the node itself.

    The path column is replaced by ``ancestor_id``, its ``level`` (1 for the root) and its ``distance`` from the
    node (0 for the node itself).
    """
    other_columns = [column for column in paths.columns if column != PATH_COLUMN]
    exploded = paths.select(
        *other_columns,
        depth().alias("_depth"),
        F.posexplode(PATH_COLUMN).alias("_index", "ancestor_id"),
    )
    level = F.col("_index").cast("long") + 1
    return exploded.select(
        *other_columns,
        "ancestor_id",
        level.alias("level"),
        (F.col("_depth") - level).alias("distance"),
    )


def ancestors(paths: DataFrame, condition: Column) -> DataFrame:
    """Return the :func:`closure` of the nodes that match ``condition``."""
    return closure(paths.where(condition))


def subtree(paths: DataFrame, node_id: Any, include_self: bool = True) -> DataFrame:
    """Filter to the paths that contain ``node_id``, without exploding them."""
    return paths.where(is_descendant_of(node_id, include_self))
