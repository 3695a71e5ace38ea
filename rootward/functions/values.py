"""Column expressions for monetary amounts, dates and small numeric arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"


def cents(amount_col: str = "amount") -> Column:
    """Convert a decimal amount to integer cents, which sum exactly and more cheaply than decimals."""
    return (F.col(amount_col) * 100).cast("long")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def month_start(date_col: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str = "date") -> Column:
    """Return the date's monthly partition value: ``yyyy-MM``, or ``undated`` for null."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit(UNDATED))


def is_valid_on(
    as_of: Column, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> Column:
    """Check whether ``valid_from <= as_of < valid_to``, treating a null bound as unbounded."""
    start, end = F.col(valid_from), F.col(valid_to)
    return (start.isNull() | (start <= as_of)) & (end.isNull() | (as_of < end))


def median_of_sorted(values: Column | str) -> Column:
    """Return the median of a sorted, non-empty array: the mean of its middle one or two elements."""
    size = F.array_size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower.cast("double") + upper.cast("double")) / 2
