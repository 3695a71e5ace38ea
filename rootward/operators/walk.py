"""Iterative, level-by-level graph traversal.

:func:`traverse`, :func:`spread` and :func:`propagate_topologically` share one loop. Each step joins only the
frontier, the rows produced by the previous step (semi-naive evaluation). Each pass is checkpointed, so the
lineage stays short and the depth is unlimited. The size of the edge table determines the join strategy:

* Within the broadcast limit, one broadcast is reused for many steps in a single Spark job.
* Above it, the edges are salted, partitioned and sorted once. Each pass is then a single step that shuffles
  only the frontier.

Every pass rebuilds its broadcast, so a long traversal switches to the partitioned strategy once the
cumulative broadcast size grows too large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.errors import LoopError
from rootward.scale.scratch import checkpoint_observing, union_all
from rootward.scale.sizes import (
    fits_broadcast,
    is_estimated_small,
    choose_partition_count,
    materialize_if_needed,
    choose_task_count,
)
from rootward.scale.skew import SALT, HotKeys, common_key_types

Aggregate = Callable[[str], Column]
Merge = Callable[[DataFrame], DataFrame]

# Levels per pass over broadcast edges. Merging shuffles all rows of a pass at every level, even levels that no
# row reaches. Long merged passes therefore only pay off on tiny graphs, where they alternate with short ones.
LEVELS_PER_PASS = 12
LONG_MERGED_PASS, SHORT_MERGED_PASS = 9, 3

# Cap on the cumulative broadcast size across all passes, as a multiple of the single-broadcast limit.
FULL_BROADCASTS = 2

# Number of steps between repartitions within a pass.
STEPS_PER_REPARTITION = 3

_FROM = "_from"
_MOVING = "_moving"
_WAITING = "_waiting"


def edge_col(column: str) -> Column:
    """Reference a column of the current edge in the expressions that define a step."""
    return F.col(f"_edge_{column}")


def traverse(
    seed: DataFrame,
    edges: DataFrame,
    *,
    at: str,
    source: str,
    advance: Mapping[str, Column],
    where: Column | None = None,
    route: str | None = None,
) -> DataFrame:
    """Return one row for every path that starts at a ``seed`` row, including the seed rows.

    :param at: the column that holds a row's current node.
    :param source: the join key in ``edges``, matched against ``at``.
    :param advance: expressions for the columns updated at each step, including ``at``. Others are unchanged.
    :param where: an additional condition for following an edge.
    :param route: an array column of the nodes visited so far, used for cycle detection. A repeated node
        raises :class:`LoopError`. Omit it only if no cycle is reachable.
    """
    looped = None
    if route:
        looped = F.when(
            F.array_position(route, F.col(at)) < F.array_size(route), F.col(route)
        )
    with closing(_EdgeTraverser(seed, edges, at, source, advance, where)) as traverser:
        return union_all(
            [rows for rows, _ in _passes(seed, traverser, looped=looped)]
        ).drop(_MOVING)


def spread(
    seed: DataFrame,
    edges: DataFrame,
    *,
    at: str,
    source: str,
    advance: Mapping[str, Column],
    combine: Mapping[str, Aggregate],
    where: Column | None = None,
    on_level: Callable[[int], None] | None = None,
) -> DataFrame:
    """Like :func:`traverse`, but aggregate converging rows so that shared nodes do not multiply the work.

    The columns in ``combine`` are aggregated, grouped by all other columns, after every step and in the
    result. No cycle may be reachable. To defer the cycle check until it is needed, pass ``on_level``: it is
    called with the number of levels traversed so far whenever another pass is required, and may raise.
    """
    keys = [column for column in seed.columns if column not in combine]
    aggregates = [
        aggregate(column).alias(column) for column, aggregate in combine.items()
    ]

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys, _MOVING).agg(*aggregates)

    pass_results = []
    with closing(_EdgeTraverser(seed, edges, at, source, advance, where)) as traverser:
        for rows, levels in _passes(seed, traverser, merge=merge):
            pass_results.append(rows)
            if levels and on_level:
                on_level(levels)
    return union_all(pass_results).groupBy(*keys).agg(*aggregates)


def propagate_topologically(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    at: str,
    source: str,
    target: str,
    send: Mapping[str, Column],
    combine: Mapping[str, Aggregate],
) -> DataFrame:
    """Evaluate a graph in topological order: a node sends messages once it has received all incoming ones.

    ``send`` defines the values that an evaluated node sends along each outgoing edge. ``combine``
    aggregates them, together with the target's own values, into the target's columns of the same name.

    The result has one row per id in ``nodes`` or ``edges``; ids missing from ``nodes`` start with
    nulls. ``settled`` is false for nodes in or downstream of a cycle, which are never fully evaluated.
    """
    value_columns = [column for column in nodes.columns if column != at]
    edges = materialize_if_needed(edges.dropna(subset=[source, target]))
    endpoints = (
        F.struct(F.col(end).alias(at), F.lit(int(end == target)).alias(_WAITING))
        for end in (source, target)
    )
    seed = nodes.withColumn(_WAITING, F.lit(0)).unionByName(
        edges.select(F.inline(F.array(*endpoints))), True
    )
    message = {
        **dict.fromkeys(value_columns, F.lit(None)),
        **send,
        at: edge_col(target),
        _WAITING: F.lit(-1),
    }
    aggregates = [
        *(combine.get(column, F.max)(column).alias(column) for column in value_columns),
        F.sum(_WAITING).alias(_WAITING),
        (F.max(_MOVING) & (F.sum(_WAITING) == 0)).alias(_MOVING),
    ]
    waiting = F.col(_WAITING) > 0

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(at).agg(*aggregates)

    with closing(_EdgeTraverser(seed, edges, at, source, message)) as traverser:
        *earlier_passes, last_pass = [
            rows for rows, _ in _passes(seed, traverser, merge=merge, waiting=waiting)
        ]
    result = union_all([*(rows.where(~waiting) for rows in earlier_passes), last_pass])
    return result.select(at, *value_columns, (~waiting).alias("settled"))


def _passes(
    seed: DataFrame,
    traverser: _EdgeTraverser,
    merge: Merge | None = None,
    waiting: Column | None = None,
    looped: Column | None = None,
) -> Iterator[tuple[DataFrame, int | None]]:
    """Yield each pass's checkpointed rows and the number of levels traversed so far (None for the last pass)."""
    moving = F.col(_MOVING) if looped is None else F.col(_MOVING) & looped.isNull()
    metrics = {"moving": F.count_if(_MOVING)} | (
        {} if looped is None else {"loop": F.min(looped)}
    )
    rows = seed.withColumn(_MOVING, F.lit(True))
    levels = 0
    for pass_length in traverser.pass_lengths(merging=merge is not None):
        rows = traverser.extend(
            merge(rows) if merge else rows, moving, pass_length - 1, merge
        )
        rows, observed = checkpoint_observing(rows, **metrics)
        if observed.get("loop"):
            raise LoopError(
                "The hierarchy runs in a loop: "
                + " > ".join(map(str, observed["loop"]))
            )
        if not observed["moving"]:
            yield rows, None
            return
        levels += pass_length
        yield rows, levels
        frontier = traverser.step(rows.where(_MOVING))
        rows = (
            frontier if waiting is None else rows.where(waiting).unionByName(frontier)
        )


class _EdgeTraverser:
    """Prepares an edge table for repeated joins and applies the column updates of each traversal step."""

    def __init__(
        self,
        seed: DataFrame,
        edges: DataFrame,
        at: str,
        source: str,
        advance: Mapping[str, Column],
        where: Column | None = None,
    ):
        self._at = F.col(at)
        self._where = F.lit(True) if where is None else where
        self._advance = {
            column: advance.get(column, F.col(column)) for column in seed.columns
        }
        self._edges = (
            materialize_if_needed(edges)
            .where(F.col(source).isNotNull())
            .toDF(
                *(
                    _FROM if column == source else f"_edge_{column}"
                    for column in edges.columns
                )
            )
        )
        self._key_type = common_key_types(
            seed.select(self._at.alias(_FROM)), self._edges, [_FROM]
        )
        self._broadcasts, self._tasks, self._passes = (
            True,
            choose_task_count(self._edges),
            1,
        )
        if not fits_broadcast(self._edges):
            self._partition_edges()

    def close(self) -> None:
        if not self._broadcasts:
            self._sorted.unpersist()

    def pass_lengths(self, merging: bool) -> Iterator[int]:
        """Yield the number of levels in each pass. Fetch each only once its pass starts, as the strategy may change."""
        merged_lengths = (
            [LONG_MERGED_PASS, SHORT_MERGED_PASS]
            if self._tasks == 1
            else [SHORT_MERGED_PASS]
        )
        for length in cycle(merged_lengths if merging else [LEVELS_PER_PASS]):
            yield length if self._broadcasts else 1

    def step(self, rows: DataFrame) -> DataFrame:
        """Start the next pass by advancing all ``rows`` along one edge, and return the new frontier."""
        self._passes += 1
        if self._broadcasts and not is_estimated_small(
            self._edges, self._passes / FULL_BROADCASTS
        ):
            self._partition_edges()
        updated_columns = (
            value.alias(column) for column, value in self._advance.items()
        )
        joined = self._join(rows.withColumn(_FROM, self._at))
        return joined.where(self._where).select(
            *updated_columns, F.lit(True).alias(_MOVING)
        )

    def extend(
        self, rows: DataFrame, moving: Column, steps: int, merge: Merge | None
    ) -> DataFrame:
        """Return ``rows`` plus all rows reached from them within ``steps`` steps over the broadcast edges.

        Each frontier row is exploded into a retained copy and an advancing copy. This keeps the plan a single
        chain of joins, whereas a union of the levels would repeat the earlier joins for every level.
        """
        is_advancing = F.col("_goes")
        retain_only = F.array(F.lit(False))
        retain_and_advance = F.array(F.lit(False), F.lit(True))
        advance_flag = F.explode(
            F.when(moving, retain_and_advance).otherwise(retain_only)
        ).alias("_goes")
        join_condition = (F.when(is_advancing, self._at) == F.col(_FROM)) & self._where
        keep_row = ~is_advancing | F.col(_FROM).isNotNull()
        columns = [
            F.when(is_advancing, expr).otherwise(F.col(name)).alias(name)
            for name, expr in self._advance.items()
        ]
        columns.append(is_advancing.alias(_MOVING))
        edges = F.broadcast(self._edges)
        for step in range(1, steps + 1):
            rows = (
                rows.select("*", advance_flag)
                .join(edges, join_condition, "left")
                .where(keep_row)
                .select(*columns)
            )
            if merge:
                rows = merge(rows)
            elif self._tasks > 1 and step % STEPS_PER_REPARTITION == 0:
                # Repartition round-robin, not by node, to avoid skew: one node may hold a large share of all paths.
                rows = rows.repartition(
                    max(self._tasks, rows.sparkSession.sparkContext.defaultParallelism)
                )
        return rows

    def _partition_edges(self) -> None:
        self._wide_nodes = HotKeys(self._edges, self._key_type)
        self._keys = [_FROM, SALT] if self._wide_nodes else [_FROM]
        salted = (
            self._wide_nodes.scatter(self._edges) if self._wide_nodes else self._edges
        )
        partitioned = salted.repartition(
            choose_partition_count(self._edges), *self._keys
        )
        self._sorted, self._broadcasts = (
            partitioned.sortWithinPartitions(*self._keys).persist(),
            False,
        )
        # The planner only uses a cached table's partitioning once the cache is materialized.
        self._sorted.count()

    def _join(self, rows: DataFrame) -> DataFrame:
        if self._broadcasts:
            return rows.join(F.broadcast(self._edges), _FROM)
        if not is_estimated_small(rows) and (hot_keys := HotKeys(rows, self._key_type)):
            return hot_keys.join(rows, self._edges, [_FROM])
        rows = self._wide_nodes.replicate(rows) if self._wide_nodes else rows
        # Force a sort-merge join; otherwise the frontier would be broadcast in every pass where it is small enough.
        return rows.join(self._sorted.hint("merge"), self._keys)
