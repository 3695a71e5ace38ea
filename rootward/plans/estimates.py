"""Reports that apply approximate aggregation, forecasting and machine learning to the postings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rootward.functions.values import cents
from rootward.jobs import routing
from rootward.models import orphans, seasons, trends, unusual
from rootward.operators import sketches
from rootward.plans.inputs import (
    COMPANY,
    load_all_paths,
    read_costs,
    read_nodes,
    load_tree,
)
from rootward.sources.warehouse import Warehouse

TRAIN_BEFORE = date(2025, 10, 1)


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of the different posting ids at or below every cost center."""
    counts = sketches.estimate_distinct_counts(
        load_all_paths(spark, data_dir), read_costs(spark, data_dir), "id"
    )
    return counts.withColumnRenamed("estimate", "distinct_postings")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 posting amounts for each subtree."""
    quantiles = {"p50_cents": 0.5, "p90_cents": 0.9, "p99_cents": 0.99}
    estimates = sketches.estimate_quantiles(
        load_tree(spark, data_dir), read_costs(spark, data_dir), cents(), quantiles
    )
    return estimates.withColumnsRenamed({"ancestor_id": "id", "values": "amounts"})


def monthly_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a subtree's costs are outliers relative to its monthly median."""
    return trends.detect_monthly_outliers(
        load_tree(spark, data_dir), read_costs(spark, data_dir)
    )


def forecast_subtree_costs(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Forecast each subtree's monthly costs for ``year`` from the trend and seasonality of the prior two years."""
    return trends.forecast(
        load_tree(spark, data_dir), read_costs(spark, data_dir), year - 2, year - 1
    )


def predict_posting_division(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the division of postings outside the training set, and store and log the accuracy."""
    predictions = (
        _store_division_predictions(spark, data_dir, train_before)
        .final(routing.PREDICTIONS)
        .read()
    )
    return predictions.select(
        "id", "date", "description", "actual_division", "predicted_division"
    )


def posting_division_accuracy(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return the prediction accuracy on held-out postings, per actual division."""
    return (
        _store_division_predictions(spark, data_dir, train_before)
        .final(routing.ACCURACY)
        .read()
    )


def cluster_spending_seasons(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster cost centers by their seasonal spending pattern."""
    return seasons.cluster_by_seasonality(read_costs(spark, data_dir), clusters)


def score_unusual_postings(
    spark: SparkSession, data_dir: str, odds: int = 20
) -> DataFrame:
    """Rank postings whose amount, timing or text is ``odds`` times less likely than usual, most anomalous first."""
    return unusual.rank_anomalies(
        load_tree(spark, data_dir), read_costs(spark, data_dir), odds
    )


def suggest_orphan_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a parent for each orphaned subtree based on its parent id, names and postings."""
    return orphans.suggest_parents(
        read_nodes(spark, data_dir), read_costs(spark, data_dir)
    )


def _store_division_predictions(
    spark: SparkSession, data_dir: str, train_before: date
) -> Warehouse:
    warehouse = Warehouse.for_one_run(spark)
    routing.route_postings(
        warehouse,
        load_tree(spark, data_dir),
        read_costs(spark, data_dir),
        COMPANY,
        train_before,
    )
    return warehouse
