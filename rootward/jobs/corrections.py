"""Upsert corrected and new postings into the cost table without rewriting existing rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.scale.scratch import checkpoint, releasing_scratch
from rootward.scale.skew import skew_join
from rootward.sources.cost_ledger import (
    CORRECTION,
    LINES_OF_CLOSED_YEARS,
    LINES_WITHOUT_ID,
    Booking,
    CostLedger,
)
from rootward.sources.csv_files import (
    COMMAS,
    CsvFormat,
    Delivery,
    folder_uri,
    read_csv_files,
)
from rootward.sources.tables import COSTS_SCHEMA
from rootward.sources.warehouse import Warehouse


@releasing_scratch()
def upsert_corrections(
    warehouse: Warehouse, folder: str, csv: CsvFormat = COMMAS, feed: str | None = None
) -> DataFrame:
    """Upsert the latest accepted line for each posting id, replacing all stored rows with that id.

    Files are ordered by name. A stored correction from a later file is never overwritten, so files may be merged
    out of order. Files already merged by this feed are skipped, and malformed files are rejected entirely.
    Lines without an id are rejected, as are lines with an archived id, whose amount has already been carried
    forward. Returns the feed's per-file report.
    """
    ledger = CostLedger(warehouse)
    feed = feed or folder_uri(warehouse.spark, folder)
    ledger.load(
        read_csv_files(warehouse.spark, folder, COSTS_SCHEMA, csv),
        feed,
        partial(_build_correction_booking, ledger),
    )
    return ledger.report(feed)


def _build_correction_booking(ledger: CostLedger, delivery: Delivery) -> Booking:
    lines = delivery.numbered().accepted_rows(
        F.col("file_name").alias("source_file"), "line_no"
    )
    rejected_lines = {LINES_WITHOUT_ID: lines.where(F.col("id").isNull())}
    lines = lines.dropna(subset="id")
    if ledger.closed_year() is not None:
        incoming_ids = checkpoint(lines.select("id").distinct())
        archived_ids = checkpoint(
            skew_join(
                ledger.archived().select("id").dropna(), incoming_ids, "id", "left_semi"
            ).distinct()
        )
        rejected_lines[LINES_OF_CLOSED_YEARS] = skew_join(
            lines, archived_ids, "id", "left_semi"
        )
        lines = skew_join(lines, archived_ids, "id", "left_anti")
    latest_line = F.max_by(
        F.struct(*lines.drop("id", "line_no").columns),
        F.struct("source_file", "line_no"),
    )
    updates = (
        lines.groupBy("id")
        .agg(latest_line.alias("last"))
        .select("id", "last.*")
        .alias("offer")
    )
    existing_corrections = (
        ledger.entries.read().where(F.col("origin") == CORRECTION).alias("held")
    )
    is_superseded = F.expr(
        "held.id = offer.id AND held.source_file > offer.source_file"
    )
    return Booking(
        updates.join(existing_corrections, is_superseded, "left_anti"),
        CORRECTION,
        rejected_lines,
    )
