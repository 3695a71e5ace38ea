"""Column expressions for hierarchy paths: arrays of ids from the root to the node itself."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_COLUMN = "hierarchy"


def depth(path: Column | str = PATH_COLUMN) -> Column:
    """Return the number of ids in the path; 1 for a root."""
    return F.array_size(path).cast("long")


def id_at_level(level: int, path: Column | str = PATH_COLUMN) -> Column:
    """Return the id at ``level`` (the root is level 1), or null if the path is shorter."""
    return F.get(path, level - 1)


def parent_of(path: Column | str = PATH_COLUMN) -> Column:
    """Return the parent id, or null for a root."""
    return F.try_element_at(path, F.lit(-2))


def parent_path(path: Column | str = PATH_COLUMN) -> Column:
    """Return the path without the node itself; empty for a root."""
    return F.slice(path, 1, F.array_size(path) - 1)


def division_of(path: Column | str = PATH_COLUMN) -> Column:
    """Return the node's top-level branch: the level 2 id, or the root id for the root itself."""
    return F.coalesce(id_at_level(2, path), id_at_level(1, path))


def position_of(node: Any, path: Column | str = PATH_COLUMN) -> Column:
    """Return the zero-based index of ``node`` in the path, or null if it is absent."""
    return F.nullif(F.array_position(path, F.lit(node)), F.lit(0)) - 1


def is_descendant_of(
    node: Any, include_self: bool = True, path: Column | str = PATH_COLUMN
) -> Column:
    """Check whether the path has ``node`` as an ancestor or, with ``include_self``, ends at it."""
    if include_self:
        return F.array_contains(path, F.lit(node))
    return F.coalesce(position_of(node, path) < F.array_size(path) - 1, F.lit(False))


def format_path(path: Column | str = PATH_COLUMN, separator: str = "/") -> Column:
    """Format the path for display. Null elements, such as level padding, become empty strings."""
    column = F.col(path) if isinstance(path, str) else path
    return F.array_join(column.cast("array<string>"), separator, "")


def path_to_json(path: Column | str = PATH_COLUMN) -> Column:
    """Serialize the path as a JSON array. Unlike :func:`format_path`, this is safe for any character in an id."""
    return F.to_json(path)


def path_from_json(json_text: Column | str, id_type: str = "string") -> Column:
    """Parse the output of :func:`path_to_json`. Malformed JSON fails the job instead of silently losing a path."""
    return F.from_json(json_text, f"array<{id_type}>", {"mode": "FAILFAST"})
