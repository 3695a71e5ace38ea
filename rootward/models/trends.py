"""Outlier detection and forecasting for the monthly cost series of each subtree."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.analytics.costs import compute_monthly_totals
from rootward.functions.values import cents, median_of_sorted, coalesce_zero
from rootward.operators.rollup import rollup

MONTHS = range(1, 13)


def detect_monthly_outliers(
    tree: DataFrame, costs: DataFrame, factor: float = 5, min_months: int = 12
) -> DataFrame:
    """Return the months whose total is more than ``factor`` median absolute deviations from their subtree's median.

    Only months with postings are included. Each subtree's series is collected into a single array, which stays
    small because it has at most one element per month.
    """
    series = (
        compute_monthly_totals(tree, costs)
        .groupBy(F.col("ancestor_id").alias("id"))
        .agg(F.collect_list(F.struct("month", "total_cents")).alias("months"))
        .where(F.array_size("months") >= min_months)
        .withColumn("totals", F.sort_array("months.total_cents"))
        .withColumn("median_cents", median_of_sorted("totals"))
        .withColumn(
            "gaps",
            F.sort_array(
                F.transform(
                    "totals", lambda total: F.abs(total - F.col("median_cents"))
                )
            ),
        )
        .withColumn("mad_cents", median_of_sorted("gaps"))
    )
    is_outlier = F.abs(
        F.col("total_cents") - F.col("median_cents")
    ) > factor * F.nullif("mad_cents", F.lit(0))
    return series.select("id", F.inline("months"), "median_cents", "mad_cents").where(
        is_outlier
    )


def forecast(
    tree: DataFrame, costs: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Forecast each subtree's monthly costs for the year after ``last_year`` from at least two years of history.

    The model is a least-squares fit with one intercept per calendar month and a shared linear trend. Over
    whole years it has thirteen sufficient statistics: one sum per calendar month, and one sum that weights each
    year by its offset from the midpoint. These are additive, so the forecasts are consistent across the hierarchy.
    """
    num_years = last_year - first_year + 1
    if num_years < 2:
        raise ValueError(
            "Trend and season can only be told apart over two years or more."
        )
    history = costs.where(
        F.col("date").between(date(first_year, 1, 1), date(last_year, 12, 31))
    ).select(
        "costcenterid",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        coalesce_zero(cents()).alias("cents"),
    )
    measures = {
        f"month_{m}": F.when(F.col("month") == m, F.col("cents")).otherwise(0)
        for m in MONTHS
    }
    measures["tilt"] = (2 * F.col("year") - first_year - last_year) * F.col("cents")
    trend = F.col("tilt") / (24 * num_years * (num_years**2 - 1))
    trend_offset = F.col("tilt") / (4 * num_years * (num_years - 1))
    monthly_forecasts = (
        F.struct(
            F.lit(date(last_year + 1, m, 1)).alias("month"),
            trend.alias("trend_cents"),
            (F.col(f"month_{m}") / num_years + trend_offset).alias("forecast_cents"),
        )
        for m in MONTHS
    )
    return rollup(tree, history, measures).select(
        F.col("ancestor_id").alias("id"), F.inline(F.array(*monthly_forecasts))
    )
