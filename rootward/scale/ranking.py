"""Distributed row numbers, ranks and running totals for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootward.scale.scratch import checkpoint

# Consecutive positions per block, which bounds the number of rows sorted in one window partition.
BLOCK_ROWS = 2**18


def with_global_row_number(
    rows: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add column ``name`` with a consecutive global row number, starting at 1. ``order_by`` must have no ties.

    The rows are range-partitioned in one shuffle, sorted and checkpointed. Only per-partition statistics are
    collected to the driver. Range partitioning samples the input for its bounds, so it should be cheap to read.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row = F.struct("*").alias("row")
    monotonic_id = F.monotonically_increasing_id().alias("place")
    partitioned_df = checkpoint(
        sorted_df.select(row, F.spark_partition_id().alias("slice"), monotonic_id)
    )
    partition_stats = sorted(
        partitioned_df.groupBy("slice").agg(F.min("place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].slice + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id], next_row_number = (
            next_row_number - min_id,
            next_row_number + row_count,
        )
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col("slice")]
    return partitioned_df.select("row.*", (F.col("place") + offset).alias(name))


def block_id_for(position: Column) -> Column:
    """Return the ID of the block that contains ``position``."""
    return F.call_function("div", position, F.lit(BLOCK_ROWS))


def with_running_totals(
    rows: DataFrame, position: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add a cumulative sum, ordered by ``position``, for each ``{output column: input column}`` in ``totals``.

    Positions must be unique, the input columns non-null, and ``rows`` cheap to read twice. Each block is summed
    locally and offset by the total of the preceding blocks, so only one row per block goes through a single task.
    """
    blocked_df = rows.withColumn("_block", block_id_for(F.col(position)))
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        F.sum(F.sum(column)).over(preceding_blocks).alias(name)
        for name, column in totals.items()
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocked_df.join(blocked_df.groupBy("_block").agg(*offsets), "_block").select(
        *rows.columns,
        *(
            (F.coalesce(name, F.lit(0)) + F.sum(column).over(block_window)).alias(name)
            for name, column in totals.items()
        ),
    )


def with_group_row_number(
    rows: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` with each row's ``row_number()`` within its group, or its ``rank()`` if ``ties`` is given.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned evenly, splitting
    groups and even runs of equal rows. Each partition numbers its own rows, offset by the number of rows of the
    same group in preceding partitions.

    :param ties: the columns in ``order_by``, if rows with equal values in them should share a rank.
    """
    ranged_df = rows.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *within, *order_by, "_origin"
    )
    partitioned_df = checkpoint(
        ranged_df.withColumns({"_slice": F.spark_partition_id(), "_everyone": F.lit(0)})
    )
    window = Window.partitionBy("_slice", *within).orderBy(*order_by)
    with_offsets_df = _add_partition_offsets(
        partitioned_df, partitioned_df, within, "_earlier"
    )
    if ties:
        with_offsets_df = _add_partition_offsets(
            with_offsets_df, partitioned_df, [*within, *ties], "_tied_earlier"
        )
    local_rank = (
        F.rank().over(window) - F.col("_tied_earlier")
        if ties
        else F.row_number().over(window)
    )
    return with_offsets_df.select(
        *rows.columns, (local_rank + F.col("_earlier")).alias(name)
    )


def _add_partition_offsets(
    rows: DataFrame, partitioned_df: DataFrame, columns: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the number of rows in preceding partitions that have the same values in ``columns``.

    Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    """
    group_key = F.struct("_everyone", *columns).alias("_group")
    preceding_partitions = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_slice", group_key)
        .count()
        .select(
            "_slice", "_group", F.sum("count").over(preceding_partitions).alias(name)
        )
        .where(F.col(name).isNotNull())
    )
    joined_df = rows.select("*", group_key).join(
        F.broadcast(offsets_df), ["_slice", "_group"], "left"
    )
    return joined_df.drop("_group").fillna(0, [name])
