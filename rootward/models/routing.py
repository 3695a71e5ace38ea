"""Predict a posting's division from its description using a decision list (Yarowsky, 1994).

Each word is a rule that predicts the division in which it occurs most often, and the most reliable rule
matching a description is applied. The model is a table with one row per word, so its size does not depend
on the number of divisions, and every prediction can be explained by a single word.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN, position_of
from rootward.functions.text import words
from rootward.operators.paths import subtree
from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import measured
from rootward.scale.skew import skew_join

# Pseudocount added to each word's total, so that a word seen only once or twice does not get high reliability.
RELIABILITY_SMOOTHING = 4


def with_division(tree: DataFrame, costs: DataFrame, company: str) -> DataFrame:
    """Add ``actual_division``: the child of ``company`` at or above the posting's cost center, or null."""
    divisions = subtree(tree, company, include_self=False).select(
        F.col("id").alias("costcenterid"),
        F.get(PATH_COLUMN, position_of(company).cast("int") + 1).alias(
            "actual_division"
        ),
    )
    return skew_join(costs, measured(divisions), "costcenterid", "left")


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn a ``division`` and ``reliability`` for each ``word`` from ``description`` and ``actual_division``."""
    grouped = examples.select(
        "actual_division", F.explode(_description_tokens()).alias("word")
    ).groupBy("word", "actual_division")
    return (
        grouped.agg(F.count("*").alias("uses"))
        .groupBy("word")
        .agg(
            F.max(F.struct("uses", "actual_division"))["actual_division"].alias(
                "division"
            ),
            (F.max("uses") / (F.sum("uses") + RELIABILITY_SMOOTHING)).alias(
                "reliability"
            ),
        )
    )


def apply_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``predicted_division``, the ``cue`` word that determined it, and that word's ``reliability``.

    Each distinct tokenized description is classified once, regardless of how many postings share it.
    """
    tokenized = checkpoint(
        postings.withColumn("wording", F.array_join(_description_tokens(), " "))
    )
    tokens = (
        tokenized.select("wording")
        .distinct()
        .withColumn("word", F.explode(F.split("wording", " ")))
    )
    best_rule = F.max(
        F.struct(
            "reliability",
            F.col("word").alias("cue"),
            F.col("division").alias("predicted_division"),
        )
    )
    predictions = (
        skew_join(tokens, rules, "word").groupBy("wording").agg(best_rule.alias("best"))
    )
    return skew_join(tokenized, measured(predictions), "wording", "left").select(
        *postings.columns, "best.*"
    )


def predict_divisions(
    tree: DataFrame, costs: DataFrame, company: str, train_before: date
) -> DataFrame:
    """Train on the postings with a known division dated before ``train_before``, and predict for all others."""
    labelled = with_division(tree, costs, company)
    is_training = F.coalesce(
        F.col("actual_division").isNotNull() & (F.col("date") < train_before),
        F.lit(False),
    )
    return apply_rules(
        checkpoint(learn_rules(labelled.where(is_training))),
        labelled.where(~is_training),
    )


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions among rows with a known division."""
    is_correct = F.col("actual_division").eqNullSafe(F.col("predicted_division"))
    return F.avg(
        F.when(F.col("actual_division").isNotNull(), is_correct.cast("double"))
    )


def _description_tokens() -> Column:
    """Tokenize the description and append an empty token, whose rule predicts the majority division as a fallback."""
    return F.array_append(words("description"), "")
