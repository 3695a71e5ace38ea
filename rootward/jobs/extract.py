"""Publish postings with their level columns as a denormalized table for reporting tools."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.errors import WarehouseError
from rootward.functions.values import UNDATED, cents, month_label, month_start
from rootward.operators.levels import get_level_columns
from rootward.scale.scratch import releasing_scratch
from rootward.scale.sizes import fits_broadcast, materialize_if_needed
from rootward.scale.skew import skew_join
from rootward.sources.warehouse import Warehouse

EXTRACT_TABLE = "cost_extract"


@releasing_scratch()
def publish_extract(
    warehouse: Warehouse,
    levels: DataFrame,
    costs: DataFrame,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Write one row per posting and path, partitioned by month. Returns the full extract.

    If ``months`` is given (``yyyy-MM`` or ``undated``), only those partitions are overwritten. Otherwise the
    whole table is overwritten, which is required after the hierarchy gains a level.
    """
    table = warehouse.final(EXTRACT_TABLE)
    levels = materialize_if_needed(levels)
    postings = costs.select("id", "date", "amount", "costcenterid", "description")
    if months is not None:
        postings = postings.where(
            reduce(or_, map(_month_range_predicate, months), F.lit(False))
        )
    joined = skew_join(
        postings, levels.withColumnRenamed("id", "costcenterid"), "costcenterid"
    )
    extract_df = joined.select(
        *postings.columns, *get_level_columns(levels), month_label().alias("month")
    )
    if not fits_broadcast(levels):
        # A shuffle join spreads every month across all tasks, so rebalance to avoid writing many small files.
        extract_df = extract_df.hint("rebalance", "month")
    if months is None or not table.exists():
        table.replace(extract_df, partition_by=["month"])
    elif len(get_level_columns(levels)) > len(get_level_columns(table.read())):
        raise WarehouseError(
            f"The hierarchy has more levels than {table}. Publish all months."
        )
    else:
        table.replace_partitions(extract_df, "month", months)
    return table.read()


def compute_control_totals(extract: DataFrame) -> DataFrame:
    """Compute row counts, cost center counts and total cents by month and top two levels, for reconciliation."""
    return extract.groupBy(
        month_start().alias("month"), "level1", _level2_or_null(extract)
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("costcenterid").alias("costcenters"),
        F.sum(cents()).alias("total_cents"),
    )


def _level2_or_null(extract: DataFrame) -> Column:
    return (
        F.col("level2") if "level2" in extract.columns else F.lit(None).cast("string")
    ).alias("level2")


def _month_range_predicate(month: str) -> Column:
    """Build a date range filter for a month. Unlike a filter on the month label, it supports predicate pushdown."""
    if month == UNDATED:
        return F.col("date").isNull()
    first_day = date.fromisoformat(f"{month}-01")
    return (F.col("date") >= first_day) & (
        F.col("date") < (first_day + timedelta(days=31)).replace(day=1)
    )
