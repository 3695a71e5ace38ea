"""Rank postings by how anomalous they are for their position in the hierarchy.

The anomaly score is the sum of three log-likelihood ratios, each comparing a typical posting with this one:

* amount: its log-scaled magnitude compared with the other postings of its cost center;
* timing: its calendar month compared with its cost center's seasonality;
* wording: words that are common in the company but rare in this branch, which suggests miscoding.

A branch is the subtree of a second-level node. The baseline of a cost center with few postings is shrunk
toward that of its branch. Postings outside the tree form one additional branch. Scoring is leave-one-out,
so a posting does not count as evidence for itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.functions.paths import division_of
from rootward.functions.text import words
from rootward.functions.values import cents, sum_or_zero
from rootward.operators.rollup import sums
from rootward.scale.ranking import with_group_row_number
from rootward.scale.scratch import checkpoint, checkpoint_observing
from rootward.scale.sizes import measured
from rootward.scale.skew import skew_join

# Weight of the branch prior, as an equivalent number of the cost center's own postings.
BRANCH_PRIOR_WEIGHT = 20

# Lower bound on the variance of log amounts, for cost centers whose amounts are constant.
MIN_VARIANCE = 0.01

# A missing amount or date is scored as an event with a probability of 1 in 100.
MISSING_SCORE = math.log(100)

_MONTH_COLUMNS = [f"month_{month}" for month in range(1, 13)]
_SCORE_COMPONENTS = ("amount", "timing", "wording")


def rank_anomalies(tree: DataFrame, costs: DataFrame, odds: float = 20) -> DataFrame:
    """Rank the postings that are at least ``odds`` times less likely than a typical one. ``rank`` 1 is the most anomalous."""
    anomalies = checkpoint(score_postings(tree, costs, math.log(odds)))
    return with_group_row_number(
        anomalies,
        "rank",
        [F.desc("score"), "id", "date", "amount_cents", "costcenterid", "description"],
    )


def score_postings(
    tree: DataFrame, costs: DataFrame, min_score: float = 0
) -> DataFrame:
    """Return the postings that score at least ``min_score`` (all by default), with their three component scores.

    Each row also has the total ``score``, the main ``reason`` and its ``branch``. During scoring, the description and
    its tokens are replaced by hashes. The text is joined back only for the rows that are returned.
    """
    tokenized = costs.withColumn("words", words("description"))
    hashed = tokenized.withColumns(
        {"text": F.xxhash64("description"), "wording": F.xxhash64("words")}
    )
    features = {
        "size": F.log1p(F.abs("amount")),
        "month": F.month("date"),
        "center": F.struct("costcenterid"),
    }
    postings = hashed.drop("description", "words").withColumns(features)
    partial_scores, metrics = checkpoint_observing(
        skew_join(postings, _build_baselines(tree, postings), "center").select(
            "id",
            "date",
            cents().alias("amount_cents"),
            "costcenterid",
            "text",
            "wording",
            "branch",
            F.coalesce(_amount_score(), F.lit(MISSING_SCORE)).alias("amount_score"),
            F.coalesce(_timing_score(), F.lit(MISSING_SCORE)).alias("timing_score"),
        ),
        postings=F.count("*"),
    )
    wording_scores = _description_scores(
        partial_scores,
        checkpoint(hashed.select("wording", "words").distinct()),
        metrics["postings"],
    )
    scores = [
        F.struct(
            F.col(f"{component}_score").alias("score"), F.lit(component).alias("aspect")
        )
        for component in _SCORE_COMPONENTS
    ]
    scored = skew_join(partial_scores, wording_scores, ["branch", "wording"])
    scored = scored.withColumn(
        "score", F.round(sum(score["score"] for score in scores), 6)
    )
    return _with_descriptions(
        checkpoint(scored.where(F.col("score") >= min_score)), hashed
    ).select(
        "id",
        "date",
        "amount_cents",
        "costcenterid",
        "description",
        *(f"{component}_score" for component in _SCORE_COMPONENTS),
        "score",
        F.greatest(*scores)["aspect"].alias("reason"),
        F.col("branch.id").alias("branch"),
    )


def _with_descriptions(scored: DataFrame, hashed: DataFrame) -> DataFrame:
    join_keys = ["text", "wording"]
    descriptions = hashed.select(*join_keys, "description")
    matched = skew_join(
        descriptions, measured(scored.select("text").distinct()), "text", "left_semi"
    )
    return skew_join(scored, matched.distinct(), join_keys)


def _build_baselines(tree: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute log-amount sums and monthly counts per cost center, smoothed with its branch's averages as a prior.

    ``center`` and ``branch`` are wrapped in structs to make the joins null-safe.
    """
    center_stats = postings.groupBy("costcenterid").agg(
        F.count("size").alias("sizes"),
        sum_or_zero("size").alias("size_sum"),
        sum_or_zero(F.col("size") ** 2).alias("square_sum"),
        F.count("month").alias("months"),
        *(
            F.count_if(F.col("month") == month).alias(name)
            for month, name in enumerate(_MONTH_COLUMNS, 1)
        ),
    )
    stat_columns = center_stats.columns[1:]
    branches = tree.select(F.col("id").alias("costcenterid"), division_of().alias("id"))
    centers = checkpoint(
        center_stats.join(branches, "costcenterid", "left").withColumn(
            "branch", F.struct("id")
        )
    )
    averages = {
        name: F.try_divide(name, "sizes") for name in ("size_sum", "square_sum")
    }
    averages |= {
        name: (F.col(name) + 1) / (F.col("months") + 12) for name in _MONTH_COLUMNS
    }
    averages |= {"sizes": F.lit(1), "months": F.lit(1)}
    priors = centers.groupBy("branch").agg(*sums(stat_columns))
    priors = priors.select(
        "branch", *(averages[name].alias(f"usual_{name}") for name in stat_columns)
    )
    smoothed = (
        (F.col(name) + BRANCH_PRIOR_WEIGHT * F.col(f"usual_{name}")).alias(name)
        for name in stat_columns
    )
    return checkpoint(
        skew_join(centers, priors, "branch").select(
            F.struct("costcenterid").alias("center"), "branch", *smoothed
        )
    )


def _amount_score() -> Column:
    log_amount = F.col("size")
    other_count = F.col("sizes") - 1
    mean = (F.col("size_sum") - log_amount) / other_count
    variance = F.greatest(
        (F.col("square_sum") - log_amount**2) / other_count - mean**2,
        F.lit(MIN_VARIANCE),
    )
    return (log_amount - mean) ** 2 / (2 * variance)


def _timing_score() -> Column:
    month_share = (F.element_at(F.array(*_MONTH_COLUMNS), F.col("month")) - 1) / (
        F.col("months") - 1
    )
    return F.when(
        F.col("month").isNotNull(), F.greatest(-F.log(12 * month_share), F.lit(0.0))
    )


def _description_scores(
    postings: DataFrame, token_lookup: DataFrame, total_postings: int
) -> DataFrame:
    """Score each branch and wording by the log ratio of expected to observed count of its most underrepresented word."""
    wording_counts = checkpoint(
        postings.groupBy("branch", "wording").agg(F.count("*").alias("uses"))
    )
    tokens = checkpoint(
        skew_join(wording_counts, token_lookup, "wording").select(
            *wording_counts.columns,
            F.explode(F.split(F.array_join("words", " "), " ")).alias("word"),
        )
    )
    branch_word_counts = checkpoint(
        tokens.groupBy("branch", "word").agg(F.sum("uses").alias("uses"))
    )
    word_counts = branch_word_counts.groupBy("word").agg(
        F.sum("uses").alias("word_uses")
    )
    branch_sizes = wording_counts.groupBy("branch").agg(
        F.sum("uses").alias("branch_postings")
    )
    expected = (F.col("word_uses") - 1) * F.try_divide(
        "branch_postings", F.lit(total_postings)
    )
    log_ratios = skew_join(
        skew_join(branch_word_counts, measured(branch_sizes), "branch"),
        word_counts,
        "word",
    ).select("branch", "word", F.log((expected + 1) / F.col("uses")).alias("shortfall"))
    return measured(
        skew_join(tokens, log_ratios, ["branch", "word"])
        .groupBy("branch", "wording")
        .agg(F.greatest(F.max("shortfall"), F.lit(0.0)).alias("wording_score"))
    )
