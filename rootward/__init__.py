"""Hierarchy analytics on Spark: paths, subtrees, roll-ups and level tables for parent-child data."""

from rootward.errors import LoopError, RootwardError
from rootward.operators.climb import climb
from rootward.operators.dominators import dominator_tree
from rootward.operators.levels import drilldown, from_levels, to_levels
from rootward.operators.loops import loop_members
from rootward.operators.outline import outline, rollup_by_ranges
from rootward.operators.paths import ancestors, closure, find_nodes, max_depth, subtree
from rootward.operators.rollup import facts_under, rollup, total_under
from rootward.operators.traversal import as_nodes, build_paths, descendants
from rootward.operators.tree import build_tree
from rootward.session import build_session
from rootward.sources.warehouse import Warehouse

__all__ = [
    "LoopError",
    "RootwardError",
    "Warehouse",
    "ancestors",
    "as_nodes",
    "build_paths",
    "build_session",
    "build_tree",
    "climb",
    "closure",
    "descendants",
    "dominator_tree",
    "drilldown",
    "facts_under",
    "find_nodes",
    "from_levels",
    "loop_members",
    "max_depth",
    "outline",
    "rollup",
    "rollup_by_ranges",
    "subtree",
    "to_levels",
    "total_under",
]
