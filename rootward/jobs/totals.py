"""Maintain subtree totals incrementally, batch by batch, without rescanning earlier postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.functions.values import cents, coalesce_zero
from rootward.operators.rollup import rollup
from rootward.scale.scratch import releasing_scratch
from rootward.sources.deltas import DeltaTable
from rootward.sources.warehouse import Warehouse

TOTALS_TABLE = "subtree_totals"

_TOTAL_COLUMNS = ("opening_cents", "added_cents", "total_cents")


def initialize_totals(warehouse: Warehouse, costs: DataFrame) -> None:
    """Overwrite the totals from ``costs`` and the stored paths, discarding any applied batches."""
    warehouse.final(TOTALS_TABLE).replace(
        _roll_up_costs(warehouse, costs, "opening_cents")
    )


@releasing_scratch()
def add_batch(warehouse: Warehouse, name: str, costs: DataFrame) -> bool:
    """Apply a batch of postings unless one named ``name`` was already applied. Returns whether this call applied it.

    Only the affected totals are written, together with the batch name, so a retry after a failure
    at any point counts the batch exactly once.
    """
    totals_table = DeltaTable.of_sums(
        warehouse.final(TOTALS_TABLE), ["ancestor_id"], _TOTAL_COLUMNS
    )
    return totals_table.apply(_roll_up_costs(warehouse, costs, "added_cents"), name)


def _roll_up_costs(
    warehouse: Warehouse, costs: DataFrame, target_column: str
) -> DataFrame:
    totals = rollup(
        warehouse.paths.read(), costs, {"total_cents": coalesce_zero(cents())}
    )
    zero = F.lit(0).cast("long")
    amount_columns = {
        "opening_cents": zero,
        "added_cents": zero,
        target_column: F.col("total_cents"),
    }
    return totals.withColumns(amount_columns).select("ancestor_id", *_TOTAL_COLUMNS)
