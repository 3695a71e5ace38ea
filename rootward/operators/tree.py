"""Operators that require a single parent per node, and the deduplication that enforces it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN, id_at_level, depth, parent_path
from rootward.functions.values import coalesce_zero
from rootward.operators.paths import closure
from rootward.operators.traversal import build_paths
from rootward.scale.ranking import with_group_row_number
from rootward.scale.scratch import checkpoint
from rootward.scale.skew import skew_join


def deduplicate_nodes(nodes: DataFrame) -> DataFrame:
    """Keep, for each non-null id, the row with the smallest ``parentid``, then other columns; nulls last."""
    sort_columns = [
        "parentid",
        *(column for column in nodes.columns if column not in ("id", "parentid")),
    ]
    sort_keys = [
        expr
        for column in sort_columns
        for expr in (F.isnull(column).alias(f"_no_{column}"), F.col(column))
    ]
    deduplicated = (
        nodes.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct(*sort_keys)).alias("_kept"))
    )
    return deduplicated.select("id", "_kept.*").select(*nodes.columns)


def build_tree(nodes: DataFrame) -> DataFrame:
    """Return ``id`` and ``hierarchy``, with exactly one path for each id reachable from a root."""
    return build_paths(deduplicate_nodes(nodes.select("id", "parentid")))


def aggregate_subtrees(
    tree: DataFrame, node_values: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate ``node_values`` over every subtree, including subtrees with no values.

    The result has one row per node, with ``id``, ``parentid``, ``root_id``, ``depth`` and the aggregates.
    """
    joined = tree.select("id", PATH_COLUMN).join(node_values, "id", "left").drop("id")
    index = F.col("_index")
    return (
        joined.select("*", F.posexplode(PATH_COLUMN).alias("_index", "id"))
        .groupBy(
            "id",
            F.get(PATH_COLUMN, index - 1).alias("parentid"),
            id_at_level(1).alias("root_id"),
            (index.cast("long") + 1).alias("depth"),
        )
        .agg(*aggregates)
    )


def profile_nodes(tree: DataFrame) -> DataFrame:
    """Compute each node's ``root_id``, ``depth``, ``children``, ``descendants``, ``leaves`` and ``height``.

    Only internal nodes are rolled up: a subtree's leaf count is its node count minus its internal node count.
    """
    child_counts = tree.groupBy(parent_path().alias(PATH_COLUMN)).agg(
        F.count("*").alias("size")
    )
    subtree_stats = (
        closure(child_counts)
        .groupBy(F.col("ancestor_id").alias("id"))
        .agg(
            F.sum(F.when(F.col("distance") == 0, F.col("size"))).alias("children"),
            F.sum("size").alias("descendants"),
            F.count("*").alias("parents"),
            (F.max("distance") + 1).alias("height"),
        )
    )
    return tree.join(subtree_stats, "id", "left").select(
        "id",
        id_at_level(1).alias("root_id"),
        depth().alias("depth"),
        coalesce_zero("children").alias("children"),
        coalesce_zero("descendants").alias("descendants"),
        (coalesce_zero("descendants") + 1 - coalesce_zero("parents")).alias("leaves"),
        coalesce_zero("height").alias("height"),
    )


def build_nested_sets(tree: DataFrame) -> DataFrame:
    """Compute the nested set bounds ``lft`` and ``rgt``, at which a depth-first traversal in id order enters and exits a node.

    Sorting the paths yields the preorder. Before the n-th node, the traversal has entered n - 1 nodes
    and exited all of them except that node's ancestors, so no actual traversal is needed.
    """
    subtree_sizes = (
        tree.select(F.explode(PATH_COLUMN).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("size"))
    )
    preorder = with_group_row_number(
        tree.select("id", PATH_COLUMN), "place", [PATH_COLUMN]
    )
    left_bound = 2 * F.col("place") - F.col("depth")
    return (
        preorder.select("id", "place", depth().alias("depth"))
        .join(subtree_sizes, "id")
        .select(
            "id",
            left_bound.alias("lft"),
            (left_bound + 2 * F.col("size") - 1).alias("rgt"),
            "depth",
        )
    )


def label_paths(nodes: DataFrame) -> DataFrame:
    """Build the tree with each node's ``label`` (its name, falling back to its id) and its path's ``labels``, root first."""
    label = F.coalesce("name", F.col("id").cast("string")).alias("label")
    labelled_nodes = deduplicate_nodes(nodes.select("id", "name", "parentid")).select(
        "id", label, "parentid"
    )
    return build_paths(labelled_nodes, trails={"labels": "label"})


def lowest_common_ancestors(
    tree: DataFrame, pairs: DataFrame, first_column: str, second_column: str
) -> DataFrame:
    """Add each pair's lowest common ancestor, which may be one of its own nodes, as ``common_id``.

    ``steps_up`` is the distance from the first node to ``common_id``, and ``steps_down`` from there to the second.
    All three are null if the nodes have different roots. Pairs with a node outside the tree are dropped.
    """

    def with_path(df: DataFrame, key: str, output_column: str) -> DataFrame:
        return skew_join(
            df,
            tree.select(
                F.col("id").alias(key), F.col(PATH_COLUMN).alias(output_column)
            ),
            key,
        )

    pair_paths = with_path(
        checkpoint(with_path(pairs, first_column, "_first")), second_column, "_second"
    )
    with_common_depth = pair_paths.withColumn(
        "_shared", F.nullif(depth(F.array_intersect("_first", "_second")), F.lit(0))
    )
    return with_common_depth.select(
        *pairs.columns,
        F.element_at("_first", F.col("_shared").cast("int")).alias("common_id"),
        (depth("_first") - F.col("_shared")).alias("steps_up"),
        (depth("_second") - F.col("_shared")).alias("steps_down"),
    )
