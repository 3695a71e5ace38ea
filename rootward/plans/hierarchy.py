"""Reports on the structure of the cost center hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootward.functions.paths import (
    PATH_COLUMN,
    id_at_level,
    depth,
    path_from_json,
    format_path,
    path_to_json,
)
from rootward.operators import paths, traversal, tree
from rootward.plans.inputs import (
    DIVISION,
    load_all_paths,
    read_nodes,
    load_tree,
    load_stored_paths,
)

NAME = "Compressed Air"
ANCHORS = ("G0020", "G0021", "G0050")


def descendants(spark: SparkSession, data_dir: str, node: str = DIVISION) -> DataFrame:
    """Return a cost center and all its descendants, directly from the adjacency list."""
    return traversal.descendants(read_nodes(spark, data_dir), node)


def build_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all root-to-node paths, to preview the hierarchy without overwriting any table."""
    return _select_path_columns(traversal.build_paths(read_nodes(spark, data_dir)))


def build_paths_from_anchors(
    spark: SparkSession, data_dir: str, anchors: Sequence[str] = ANCHORS
) -> DataFrame:
    """Build the paths that start at the given cost centers instead of at the roots."""
    anchored_paths = traversal.build_paths(read_nodes(spark, data_dir), anchors)
    return _select_path_columns(
        anchored_paths.withColumn("anchor_id", id_at_level(1)), "anchor_id"
    )


def materialize_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all paths so that later queries need no recursion, and return the stored table."""
    return _select_path_columns(load_stored_paths(spark, data_dir))


def max_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of levels in the hierarchy."""
    return paths.max_depth(load_stored_paths(spark, data_dir))


def find_nodes(spark: SparkSession, data_dir: str, name: str = NAME) -> DataFrame:
    """Return the cost centers with the given name, and their paths."""
    return _select_path_columns(
        paths.find_nodes(load_stored_paths(spark, data_dir), name)
    ).drop("depth")


def ancestors(spark: SparkSession, data_dir: str, name: str = NAME) -> DataFrame:
    """Return the ancestors at every level for the cost centers with the given name."""
    return paths.ancestors(
        load_stored_paths(spark, data_dir), F.col("name") == name
    ).drop("distance")


def closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure (bridge) table that pairs every cost center with itself and each of its ancestors."""
    return paths.closure(load_stored_paths(spark, data_dir)).drop("level")


def subtree_inclusive(
    spark: SparkSession, data_dir: str, node: str = DIVISION
) -> DataFrame:
    """Return a cost center and all its descendants, using the materialized paths."""
    return paths.subtree(load_stored_paths(spark, data_dir), node).drop(PATH_COLUMN)


def subtree_strict(
    spark: SparkSession, data_dir: str, node: str = DIVISION
) -> DataFrame:
    """Return a cost center's descendants, excluding the cost center itself."""
    return paths.subtree(
        load_stored_paths(spark, data_dir), node, include_self=False
    ).drop(PATH_COLUMN)


def path_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each path to JSON for external systems, then parse the ids back from it."""
    serialized = load_all_paths(spark, data_dir).select(
        "id", path_to_json().alias("hierarchy_json")
    )
    parsed = serialized.withColumn(PATH_COLUMN, path_from_json("hierarchy_json"))
    return parsed.select(
        "id", "hierarchy_json", format_path().alias("path"), depth().alias("depth")
    )


def node_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cost center's depth, fan-out, subtree size and height."""
    return tree.profile_nodes(load_tree(spark, data_dir))


def nested_set_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested set bounds, for sorting the tree and selecting a subtree with a range filter."""
    return tree.build_nested_sets(load_tree(spark, data_dir))


def _select_path_columns(rows: DataFrame, *leading_columns: str) -> DataFrame:
    return rows.select(
        *leading_columns,
        "id",
        "name",
        format_path().alias("path"),
        depth().alias("depth"),
    )
