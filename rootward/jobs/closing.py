"""Year-end close: archive a year's postings and replace them with one balance per cost center."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.errors import DataError
from rootward.sources.cost_ledger import CARRIED, CostLedger
from rootward.sources.tables import COSTS_SCHEMA
from rootward.sources.warehouse import BATCH_COLUMN, Warehouse


def close_year(warehouse: Warehouse, year: int, schema: str = COSTS_SCHEMA) -> bool:
    """Archive all rows dated in or before ``year``, and carry their balances forward to January 1 of the next year.

    Undated rows are retained. Late-arriving postings for a closed year are redated to that day on load. The balances
    and the closed-year marker are committed atomically, after validating that no cost center's total changes. Until
    then, the year's archive partition is uncommitted and is overwritten by the next attempt.

    Returns whether the year was still open. Closing it again is a no-op.
    """
    ledger = CostLedger(warehouse, schema)
    ledger.prepare()
    last_closed_year = ledger.closed_year() or 0
    if year <= last_closed_year:
        return False
    current_costs = warehouse.costs.read()
    opening_date = F.lit(date(year + 1, 1, 1))
    ledger.archive.create(
        f"{current_costs.schema.toNullable().toDDL()}, {BATCH_COLUMN} bigint",
        [BATCH_COLUMN],
    )
    for batch_year in ledger.archive.batches():
        if batch_year > last_closed_year:
            ledger.archive.drop_batch(batch_year)
    ledger.archive.write_batch(year, current_costs.where(F.col("date") < opening_date))

    balance = (
        F.sum("amount")
        .try_cast(current_costs.schema["amount"].dataType)
        .alias("amount")
    )
    balances = (
        ledger.archive.read()
        .where(F.col(BATCH_COLUMN) == year)
        .groupBy("costcenterid")
        .agg(balance)
    )
    opening_balances = balances.withColumns(
        {"date": opening_date, "origin": F.lit(CARRIED)}
    )
    retained_costs = current_costs.where(
        F.col("date").isNull() | (F.col("date") >= opening_date)
    )
    ledger.rewrite(
        retained_costs.unionByName(opening_balances, allowMissingColumns=True),
        year,
        partial(_validate_totals, current_costs),
    )
    return True


def _validate_totals(before: DataFrame, after: DataFrame) -> None:
    """Raise if any cost center's total changed. This also catches balances that overflow the amount's precision."""
    combined = before.select(
        "costcenterid", F.col("amount").alias("before"), F.lit(None).alias("after")
    )
    combined = combined.union(after.select("costcenterid", F.lit(None), "amount"))
    totals = combined.groupBy("costcenterid").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    if mismatch := totals.where("before IS DISTINCT FROM after").first():
        raise DataError(
            f"Closing would change the total of {mismatch.costcenterid} from {mismatch.before} to {mismatch.after}."
        )
