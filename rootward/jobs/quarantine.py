"""Quarantine jobs for malformed cost lines: list pending lines, replay repairs and reconcile line counts.

A line is keyed by ``feed``, ``file_name`` and ``line_no``. ``cost_quarantine`` stores the raw text of each malformed
line, and ``cost_repairs`` the corrected text that was later loaded. Both are append-only and written with the postings.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.errors import DataError
from rootward.functions.values import sum_or_zero
from rootward.jobs.findings import store_findings
from rootward.scale.scratch import checkpoint_observing, releasing_scratch
from rootward.sources.cost_ledger import (
    QUARANTINE,
    REPAIRED,
    REPAIRS,
    Booking,
    CostLedger,
)
from rootward.sources.csv_files import COMMAS, LOADED, CsvFormat, check_lines
from rootward.sources.tables import COSTS_SCHEMA
from rootward.sources.warehouse import BATCH_COLUMN, Warehouse

LINE_KEY = ["feed", "file_name", "line_no"]
REPLAY_REPORT_TABLE = "cost_replay_report"

STILL_BAD = "still_bad"
NOT_WAITING = "not_waiting"


def get_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined lines that have not been repaired, with the raw ``line`` and the rejection ``reason``."""
    logs = CostLedger(warehouse).logs
    lines = logs[QUARANTINE].read().select(*LINE_KEY, "line", "reason")
    if not logs[REPAIRS].exists():
        return lines
    return lines.join(
        logs[REPAIRS].read().where(F.col(BATCH_COLUMN) > 0), LINE_KEY, "left_anti"
    )


@releasing_scratch()
def replay_repairs(
    warehouse: Warehouse,
    repairs: DataFrame,
    schema: str = COSTS_SCHEMA,
    csv: CsvFormat = COMMAS,
) -> DataFrame:
    """Load each quarantined line that has a valid ``line`` in ``repairs``, and release it from quarantine.

    If a line has several valid repairs, the lexicographically smallest is used. The job is idempotent: a line loads
    at most once, even after resubmission or a failed run. Returns one row per submitted line, with its ``outcome``:
    ``repaired``, ``still_bad`` (with a ``reason``) or ``not_waiting``.
    """
    ledger = CostLedger(warehouse, schema)
    batch_id = ledger.prepare()
    candidates = repairs.select(*LINE_KEY, "line", F.col("line").alias("text")).dropna(
        subset="line"
    )
    best_candidate = F.min(F.struct("reason", "text", "record")).alias("best")
    deduplicated_df = (
        check_lines(candidates, schema, csv)
        .groupBy(*LINE_KEY)
        .agg(best_candidate)
        .select(*LINE_KEY, "best.*")
    )
    outcome = (
        F.when(F.isnull("waits"), NOT_WAITING)
        .when(F.isnull("reason"), REPAIRED)
        .otherwise(STILL_BAD)
    )
    outcomes_df = deduplicated_df.join(
        get_quarantined_lines(warehouse).select(*LINE_KEY, F.lit(True).alias("waits")),
        LINE_KEY,
        "left",
    )
    outcomes_df = outcomes_df.withColumns(
        {"line_no": F.col("line_no").cast("long"), "outcome": outcome}
    )
    outcomes_df, metrics = checkpoint_observing(
        outcomes_df, repaired=F.count_if(F.col("outcome") == REPAIRED)
    )

    if metrics.get("repaired"):
        repaired_df = outcomes_df.where(F.col("outcome") == REPAIRED)
        postings = repaired_df.selectExpr(
            "record.*", "feed", "file_name AS source_file", "line_no AS source_line"
        )
        ledger.book(
            batch_id,
            Booking(
                postings,
                REPAIRED,
                {REPAIRS: repaired_df.select(*LINE_KEY, F.col("text").alias("line"))},
            ),
        )
        validate_line_counts(warehouse, batch_id)
    report = outcomes_df.select(*LINE_KEY, "outcome", "reason")
    is_invalid = F.col("outcome") == STILL_BAD
    return store_findings(
        warehouse.staging(REPLAY_REPORT_TABLE),
        report,
        "offered lines are still bad",
        is_invalid,
    )


def normalize_date_and_amount(lines: DataFrame, csv: CsvFormat = COMMAS) -> DataFrame:
    """Keep five-field lines, converting ``dd.MM.yyyy`` dates to ISO and an amount's trailing minus to a leading one."""
    fields = F.split("line", re.escape(csv.delimiter))
    iso_date = F.regexp_replace(
        F.get(fields, 1), r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
    )
    amount = F.regexp_replace(F.get(fields, 2), r"\A(.*)-\z", "-$1")
    normalized_line = F.concat_ws(
        csv.delimiter, F.get(fields, 0), iso_date, amount, F.slice(fields, 4, 2)
    )
    return lines.where(F.size(fields) == 5).withColumn("line", normalized_line)


def reconcile_line_counts(
    warehouse: Warehouse, batch_id: int | None = None
) -> DataFrame:
    """Compare each file's ``data_lines`` with its ``stored`` and ``quarantined`` counts, reporting the gap as ``missing``.

    With ``batch_id``, the counts cover only what that load added. Otherwise they are totals for the files loaded with
    quarantine enabled, including archived postings. A corrected posting removed by compaction counts as missing.
    """
    ledger = CostLedger(warehouse)
    batch_filter = F.lit(True) if batch_id is None else F.col(BATCH_COLUMN) == batch_id
    postings = ledger.entries.read().where(batch_filter).drop(BATCH_COLUMN)
    postings = postings.unionByName(ledger.archived()) if batch_id is None else postings
    counts_df = postings.dropna(subset="source_line").selectExpr(
        "feed", "source_file AS file_name", "1 AS stored"
    )
    counts_df = counts_df.unionByName(
        ledger.files.read().where(batch_filter & (F.col("status") == LOADED)),
        allowMissingColumns=True,
    )
    for name, sign in ((QUARANTINE, 1), (REPAIRS, -1)):
        if name == QUARANTINE or ledger.logs[name].exists():
            lines = (
                ledger.logs[name]
                .read()
                .where(batch_filter)
                .withColumn("quarantined", F.lit(sign))
            )
            counts_df = counts_df.unionByName(lines, allowMissingColumns=True)
    aggregations = (
        sum_or_zero(name).alias(name)
        for name in ("data_lines", "stored", "quarantined")
    )
    has_line_numbers = (F.count("stored") + F.count("quarantined") > 0).alias(
        "is_numbered"
    )
    file_counts = counts_df.groupBy("feed", "file_name").agg(
        *aggregations, has_line_numbers
    )
    file_counts = file_counts.where("is_numbered") if batch_id is None else file_counts
    return file_counts.drop("is_numbered").withColumn(
        "missing", F.expr("data_lines - stored - quarantined")
    )


def validate_line_counts(warehouse: Warehouse, batch_id: int | None = None) -> None:
    """Raise ``DataError`` if :func:`reconcile_line_counts` reports a mismatch for any file."""
    if (
        mismatch := reconcile_line_counts(warehouse, batch_id)
        .where(F.col("missing") != 0)
        .first()
    ):
        raise DataError(
            f"{mismatch.file_name} has {mismatch.data_lines} data lines, "
            f"but {mismatch.stored} are stored and {mismatch.quarantined} quarantined."
        )
