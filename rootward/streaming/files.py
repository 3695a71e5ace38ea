"""Exactly-once streaming ingestion of cost files."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootward.functions.values import cents
from rootward.jobs.loading import accepted_postings
from rootward.sources.cost_ledger import CostLedger
from rootward.sources.csv_files import (
    COMMAS,
    EMPTY,
    LOADED,
    CsvFormat,
    folder_uri,
    parse_lines,
    stream_lines,
)
from rootward.sources.tables import COSTS_SCHEMA
from rootward.sources.warehouse import BATCH_COLUMN, Warehouse
from rootward.streaming.batches import FILE_STREAM_OPTIONS, start


def load_new_files(
    warehouse: Warehouse,
    source_dir: str,
    interval: str | None = None,
    csv: CsvFormat = COMMAS,
    **options: str,
) -> StreamingQuery:
    """Append postings from new CSV files to the cost table, and record the files in its ledger.

    Unlike a batch load, the stream never rereads a file, so a rejected file must be resubmitted under a new name.
    Zero-byte files are never detected, and hidden files are only reported with the next delivery.
    """
    ledger = CostLedger(warehouse)
    source_uri = folder_uri(warehouse.spark, source_dir)
    ledger.prepare()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.load(
            parse_lines(batch_df, source_dir, COSTS_SCHEMA, csv),
            source_uri,
            accepted_postings,
        )

    lines_df = stream_lines(
        warehouse.spark, source_dir, **FILE_STREAM_OPTIONS, **options
    )
    return start(
        lines_df,
        process_batch,
        warehouse,
        f"cost_files_{sha256(source_uri.encode()).hexdigest()[:16]}",
        interval,
    )


def get_load_status(warehouse: Warehouse) -> DataFrame:
    """Return each file in the ledger with the row count and total cents actually stored. Empty files count as loaded."""
    ledger = CostLedger(warehouse)
    file_stats = ledger.entries.read().groupBy(
        BATCH_COLUMN, F.col("source_file").alias("file_name")
    )
    file_stats = file_stats.agg(
        F.count("*").alias("rows_stored"), F.sum(cents()).alias("total_cents")
    )
    status_df = (
        ledger.report()
        .replace(EMPTY, LOADED, "status")
        .join(file_stats, [BATCH_COLUMN, "file_name"], "left")
    )
    return status_df.fillna(0, ["rows_stored"]).select(
        "file_name", "status", "data_lines", "rows_stored", "total_cents"
    )
