"""Resolve parent chains to their roots by pointer jumping, in O(log depth) passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.scale.scratch import checkpoint, checkpoint_observing, union_all
from rootward.scale.sizes import (
    fits_broadcast,
    materialize_if_needed,
    choose_task_count,
)
from rootward.scale.skew import skew_join

ROOTED = "rooted"
MISSING_PARENT = "missing_parent"
LOOP = "loop"

# Jumps per pass when the target rows can be broadcast. Twice as many would make the generated code
# too large for the JVM to compile.
BROADCAST_JUMPS = 7

# Once paths reach this length, those that lead into a cycle are cleared so that they stop growing.
LONG_PATH_THRESHOLD = 64

# State columns: the next jump target (null once the chain has ended), and whether the chain ended at an unknown id.
_NEXT, _LOST = "_next", "_lost"


def climb(
    nodes: DataFrame, from_top: Sequence[str] = (), trail: Column | None = None
) -> DataFrame:
    """Follow ``parentid`` from every node to its root, at any depth. Ids must be unique and not null.

    The input columns are kept and the following are added:

    * ``status``: ``rooted`` if the chain ends at a null parent, ``missing_parent`` if it ends at an
      unknown id, ``loop`` if it enters a cycle. The columns below are null unless it is ``rooted``.
    * ``top_id`` and ``steps``: the root of the chain, and the distance to it.
    * ``top_<column>`` for each column in ``from_top``: its value at the root.
    * ``trail``: the ``trail`` arrays of all nodes on the chain, concatenated from the root down.

    Each jump replaces a row's pointer with its target's pointer (pointer doubling), so even a chain of
    a million nodes takes twenty passes. Rows whose chain has ended are not rewritten.
    """
    added_columns = {
        "steps": F.lit(0).cast("long"),
        **{f"top_{column}": F.col(column) for column in ("id", *from_top)},
        **({} if trail is None else {"trail": trail}),
    }
    initial = materialize_if_needed(nodes).withColumns(
        {_NEXT: F.col("parentid"), _LOST: F.lit(False), **added_columns}
    )
    status = (
        F.when(F.col(_NEXT).isNotNull(), LOOP)
        .when(F.col(_LOST), MISSING_PARENT)
        .otherwise(ROOTED)
    )
    rooted_columns = (
        F.when(F.col("status") == ROOTED, F.col(column)).alias(column)
        for column in added_columns
    )
    return (
        _run_pointer_jumping(initial, list(added_columns))
        .withColumn("status", status)
        .select(*nodes.columns, "status", *rooted_columns)
    )


def _run_pointer_jumping(active: DataFrame, added_columns: list[str]) -> DataFrame:
    """Run passes until only rows on or below a cycle remain active. Each of those has then traversed ``span`` nodes."""
    is_finished = F.col(_NEXT).isNull()
    metric_exprs = {
        "rows": F.count("*"),
        "left": F.count(_NEXT),
        "longest": F.max(F.when(is_finished, F.col("steps") + 1)),
    }
    finished = []
    active_fraction = 1.0
    span = 1
    prev_active_count = None
    while True:
        advanced, num_jumps = _run_jump_pass(
            active, finished, added_columns, active_fraction
        )
        checkpointed, metrics = checkpoint_observing(advanced, **metric_exprs)
        if prev_active_count and metrics["rows"] > prev_active_count:
            raise ValueError(
                "Rows multiplied while climbing, so some id is not unique."
            )
        prev_span, span = span, span * (num_jumps + 1)
        # Any longer acyclic chain would contain a finished node whose own chain has span - 1 nodes.
        if not metrics["left"] or (metrics["longest"] or 0) < span - 1:
            return union_all([*finished, checkpointed])
        finished.append(checkpointed.where(is_finished))
        active = checkpointed.where(~is_finished)
        active_fraction = metrics["left"] / metrics["rows"]
        prev_active_count = metrics["left"]
        if "trail" in added_columns and prev_span < LONG_PATH_THRESHOLD <= span:
            active = _clear_cyclic_paths(active)
            active_fraction = 1.0


def _run_jump_pass(
    active: DataFrame,
    finished: list[DataFrame],
    added_columns: list[str],
    active_fraction: float,
) -> tuple[DataFrame, int]:
    """Run one pass and return the updated rows and the jump count. ``active_fraction`` is the active share of the checkpoint."""
    columns = [
        *(
            name
            for name in active.columns
            if name not in (_NEXT, _LOST, *added_columns)
        ),
        *_columns_after_jump(added_columns),
    ]
    all_rows = union_all([*finished, active])
    targets = all_rows.select(
        *(
            F.col(name).alias(f"_up_{name}")
            for name in ("id", _NEXT, _LOST, *added_columns)
        )
    )
    if not fits_broadcast(active, active_fraction):
        return (
            skew_join(
                active, targets.withColumn(_NEXT, F.col("_up_id")), _NEXT, "left"
            ).select(*columns),
            1,
        )

    if finished:
        # Every jump targets a row that some active row points to now, so there are no more targets than active rows.
        targets = targets.join(
            F.broadcast(active.select(_NEXT).toDF("_up_id")), "_up_id", "left_semi"
        )
    if (num_partitions := choose_task_count(active, active_fraction)) > 1:
        active = active.repartition(num_partitions, "id")
    targets = F.broadcast(targets)
    join_condition = F.col(_NEXT) == F.col("_up_id")
    for _ in range(BROADCAST_JUMPS):
        active = active.join(targets, join_condition, "left").select(*columns)
    return active, BROADCAST_JUMPS


def _columns_after_jump(added_columns: list[str]) -> list[Column]:
    """Return the updated state columns for a row that has been left-joined to its jump target."""
    has_target = F.col("_up_id").isNotNull()
    accumulated = {
        "steps": F.col("steps") + F.col("_up_steps") + 1,
        "trail": F.concat("_up_trail", "trail"),
    }
    return [
        F.col(f"_up_{_NEXT}").alias(_NEXT),
        F.coalesce(f"_up_{_LOST}", F.col(_LOST) | F.col(_NEXT).isNotNull()).alias(
            _LOST
        ),
        *(
            F.when(has_target, accumulated.get(column, F.col(f"_up_{column}")))
            .otherwise(F.col(column))
            .alias(column)
            for column in added_columns
        ),
    ]


def _clear_cyclic_paths(active: DataFrame) -> DataFrame:
    """Set ``trail`` to null for rows on or below a cycle, detected by running :func:`climb` without ``trail``."""
    statuses = climb(active.select("id", F.col(_NEXT).alias("parentid"))).select(
        "id", F.col("status").alias("_fate")
    )
    cleared = active.join(statuses, "id").withColumn(
        "trail", F.when(F.col("_fate") != LOOP, F.col("trail"))
    )
    return checkpoint(cleared.drop("_fate"))
