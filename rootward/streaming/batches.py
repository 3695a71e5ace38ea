"""Helpers for running ``foreachBatch`` queries and deduplicating rows across micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootward.scale.scratch import checkpoint_observing, releasing_scratch
from rootward.scale.sizes import (
    BYTES_PER_PARTITION,
    estimate_size_bytes,
    fits_broadcast,
    is_estimated_small,
)
from rootward.sources.warehouse import BATCH_COLUMN, Table, Warehouse

# By default, the file source ignores files more than a week older than the newest file it has seen.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d"}

# Number of batches between compaction checks.
COMPACTION_INTERVAL = 32


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, **options: str
) -> DataFrame:
    """Read a directory of Parquet files as a stream. Use ``maxBytesPerTrigger`` to limit the batch size."""
    return (
        spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS, **options)
        .parquet(folder)
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID, checkpointing under ``name``."""
    writer = stream_df.writeStream.foreachBatch(releasing_scratch()(process_batch))
    writer = writer.option("checkpointLocation", warehouse.stream_checkpoint(name))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def append_deduplicated(table: Table, batch_id: int, rows: DataFrame) -> None:
    """Append ``rows``, deduplicated within the batch and against all previous batches, regardless of age.

    The table is partitioned by ``month`` and batch. The first batch, which contains the feed's entire backlog,
    has no history to compare against and skips the anti join.
    """
    new_df = rows.distinct()
    if batch_id:
        if batch_id % COMPACTION_INTERVAL == 0:
            _compact_small_partitions(table, batch_id)
        new_df = _exclude_existing_rows(table, batch_id, new_df)
    table.write_batch(batch_id, new_df.hint("rebalance", "month"))


def read_previous_batches(table: Table, batch_id: int, months: list[str]) -> DataFrame:
    """Read the rows written by batches before ``batch_id`` for the given months."""
    return table.read().where(
        (F.col(BATCH_COLUMN) < batch_id) & F.col("month").isin(months)
    )


def _exclude_existing_rows(table: Table, batch_id: int, rows: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against previous batches, reading only the months observed while checkpointing ``rows``.

    If the batch fits in a broadcast, a semi join prefilters the history so that it is never shuffled in full.
    """
    new_df, metrics = checkpoint_observing(rows, months=F.collect_set("month"))
    new_df = new_df.alias("fresh")
    existing_df = read_previous_batches(
        table, batch_id, metrics.get("months", [])
    ).alias("earlier")
    join_condition = [
        F.col(f"fresh.{column}").eqNullSafe(F.col(f"earlier.{column}"))
        for column in rows.columns
    ]
    if not is_estimated_small(existing_df) and fits_broadcast(new_df):
        existing_df = existing_df.join(F.broadcast(new_df), join_condition, "left_semi")
    return new_df.join(existing_df, join_condition, "left_anti")


def _compact_small_partitions(table: Table, batch_id: int) -> None:
    """Compact to one partition per month if partitions are small on average, so their count bounds the rewrite cost."""
    existing_df = table.read().where(F.col(BATCH_COLUMN) < batch_id)
    if estimate_size_bytes(existing_df) < BYTES_PER_PARTITION * len(table.partitions()):
        compacted_df = existing_df.withColumn(
            BATCH_COLUMN, F.lit(batch_id - 1).cast("long")
        ).hint("rebalance", "month")
        table.replace(compacted_df, ["month", BATCH_COLUMN])
