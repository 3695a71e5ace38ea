"""Traverse an adjacency list to find descendants and build paths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN
from rootward.operators.walk import edge_col, traverse
from rootward.scale.sizes import materialize_if_needed


def as_nodes(df: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Rename the key columns of a parent-child table to ``id`` and ``parentid``, as the operators expect."""
    return df.withColumnsRenamed({id_column: "id", parent_column: "parentid"})


def build_paths(
    nodes: DataFrame,
    roots: Sequence[Any] | None = None,
    trails: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one row per path, with its ids in ``hierarchy`` and all columns of its last node except ``parentid``.

    Duplicate rows and multiple parents produce additional paths. Rows with a null id and rows unreachable
    from a root are dropped. A cycle reachable from a root raises :class:`~rootward.errors.LoopError`.

    :param roots: the ids at which paths start, regardless of their parents. Defaults to all rows with a
        null ``parentid``.
    :param trails: additional array columns to collect along each path, root first, as ``{new column: node column}``.
    """
    return _build_paths_from(
        nodes.where(F.col("id").isNotNull()), _root_condition(roots), trails or {}
    )


def descendants(nodes: DataFrame, node_id: Any) -> DataFrame:
    """Return the node and all its descendants, once per path, even if ``node_id`` is unreachable from a root."""
    return _build_paths_from(nodes, _root_condition([node_id]), {}).drop(PATH_COLUMN)


def extend_paths(
    paths: DataFrame, nodes: DataFrame, trails: Mapping[str, str] | None = None
) -> DataFrame:
    """Return ``paths`` together with all paths that extend them through ``nodes``."""
    column_updates = {
        column: edge_col(column) for column in nodes.columns if column != "parentid"
    }
    for array_column, column in {PATH_COLUMN: "id", **(trails or {})}.items():
        column_updates[array_column] = F.concat(array_column, F.array(edge_col(column)))
    return traverse(
        paths,
        nodes,
        at="id",
        source="parentid",
        advance=column_updates,
        route=PATH_COLUMN,
    )


def _root_condition(roots: Sequence[Any] | None) -> Column:
    if isinstance(roots, str):
        raise TypeError("roots is a list of ids, not a single id.")
    return (
        F.col("parentid").isNull() if roots is None else F.col("id").isin(list(roots))
    )


def _build_paths_from(
    nodes: DataFrame, is_root: Column, trails: Mapping[str, str]
) -> DataFrame:
    nodes = materialize_if_needed(nodes)
    initial_arrays = {
        array_column: F.array(column)
        for array_column, column in {PATH_COLUMN: "id", **trails}.items()
    }
    return extend_paths(
        nodes.where(is_root).drop("parentid").withColumns(initial_arrays), nodes, trails
    )
