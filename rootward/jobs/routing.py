"""Predict the division of each posting and record the prediction accuracy."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.models.routing import accuracy, predict_divisions
from rootward.scale.scratch import releasing_scratch
from rootward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREDICTIONS = "predicted_divisions"
ACCURACY = "division_accuracy"


@releasing_scratch()
def route_postings(
    warehouse: Warehouse,
    tree: DataFrame,
    costs: DataFrame,
    company: str,
    train_before: date,
) -> None:
    """Write a prediction for every posting outside the training set, and the holdout accuracy per actual division."""
    predictions_table = warehouse.final(PREDICTIONS)
    accuracy_table = warehouse.final(ACCURACY)
    predictions_table.replace(
        predict_divisions(tree, costs.drop("amount"), company, train_before)
    )
    labeled_by_division = (
        predictions_table.read()
        .dropna(subset="actual_division")
        .groupBy(F.col("actual_division").alias("division_id"))
    )
    accuracy_table.replace(
        labeled_by_division.agg(
            F.count("*").alias("held_out"), accuracy().alias("accuracy")
        )
    )
    overall_accuracy = (
        accuracy_table.read()
        .agg(F.sum(F.col("held_out") * F.col("accuracy")) / F.sum("held_out"))
        .first()[0]
    )
    log.info(
        "The share of held-out postings with the right division is %s; see %s",
        overall_accuracy,
        accuracy_table,
    )
