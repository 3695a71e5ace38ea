"""DataFrame size estimates, used to guard broadcasts and to choose task and partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rootward.scale.scratch import checkpoint

MAX_BROADCAST_ROWS = 1_000_000

# On-disk size that a single task can process almost instantly.
BYTES_PER_TASK = 512 * 1024

# On-disk size that a single task can still sort in memory once decompressed.
BYTES_PER_PARTITION = 16 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df``: the file size for a scan, and an overestimate after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_broadcast_threshold(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes, which is negative if nothing is broadcast."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_estimated_small(df: DataFrame, share: float = 1.0) -> bool:
    """Whether the size of ``frame``, or that share of it, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = get_broadcast_threshold(df)
    return threshold > 0 and estimate_size_bytes(df) <= threshold / share


def fits_broadcast(df: DataFrame, share: float = 1.0) -> bool:
    """Like :func:`is_estimated_small`, but confirmed by a row count, as highly compressed files can hold many rows.

    The planner's estimate ignores filters. ``share`` is their known selectivity: the fraction of stored rows they keep.
    """
    if not is_estimated_small(df, share):
        return False
    return (
        estimate_size_bytes(df) * share <= BYTES_PER_TASK
        or df.count() <= MAX_BROADCAST_ROWS
    )


def choose_task_count(df: DataFrame, share: float = 1.0) -> int:
    """Return the number of tasks to use for expensive work on a small table, which Spark would read in one task."""
    return 1 + int(estimate_size_bytes(df) * share) // BYTES_PER_TASK


def choose_partition_count(df: DataFrame, growth: int = 1) -> int:
    """Return a fixed partition count for a large stored table that uses all cores and avoids oversized partitions.

    :param growth: the approximate number of output rows per input row. Spark sizes partitions by their input only.
    """
    min_partitions = estimate_size_bytes(df) * growth // BYTES_PER_PARTITION
    return max(df.sparkSession.sparkContext.defaultParallelism, min_partitions)


def measured(df: DataFrame) -> DataFrame:
    """Like :func:`materialize_if_needed`, but also checkpoint a large scan to get its actual size after filtering.

    This is worthwhile when the result may be small enough to broadcast, which avoids shuffling a much larger table.
    """
    return materialize_if_needed(df) if is_estimated_small(df) else checkpoint(df)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for repeated reads, unless it is tiny or a plain scan."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_cheap = (
        plan.nodeName() == "LogicalRelation"
        or estimate_size_bytes(df) <= BYTES_PER_TASK
    )
    return df if is_cheap else checkpoint(df)


def needs_shuffle(df: DataFrame) -> bool:
    """Return whether the plan of ``df`` contains a join, an aggregation or a window."""
    patterns = df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    plan = df._jdf.queryExecution().optimizedPlan()
    return any(
        map(
            plan.containsPattern,
            (patterns.JOIN(), patterns.AGGREGATE(), patterns.WINDOW()),
        )
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
