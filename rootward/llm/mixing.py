"""Sample a corpus to target mixture weights with iterative proportional fitting (IPF), using only DataFrame functions.

Tokens are summed per cell, a combination of labels such as source, language and topic. IPF, also known as raking,
rescales the cell weights to match each label's target marginals in turn until all are met (Deming and Stephan, 1940).
The fitted weight of a cell is the sampling probability of its documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.errors import DataError
from rootward.llm.corpus import WORD_PATTERN, coalesce_empty
from rootward.scale.scratch import checkpoint, checkpoint_observing, union_all
from rootward.scale.sizes import choose_task_count
from rootward.scale.skew import skew_join

# IPF has converged when an iteration reallocates at most this fraction of the token budget.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000

# Cap the weights, which would otherwise diverge for a value with too few tokens to meet its target.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class TemperatureTarget:
    """Weight each value by its token count raised to ``exponent``: 1 keeps the original mixture, 0 makes it uniform."""

    exponent: float


Target = Mapping[str | None, float] | TemperatureTarget
"""Target weights for one label's values. They need not sum to 1, and unlisted values get weight 0."""


def word_count(text: Column | str) -> Column:
    """Count words, as a proxy for tokens when the corpus has no token counts."""
    return F.regexp_count(coalesce_empty(text), F.lit(WORD_PATTERN)).cast("long")


def lexical_topic(text: Column | str, num_topics: int) -> Column:
    """Assign one of ``num_topics`` pseudo-topics from the MinHash of a text's long words, for corpora without topics.

    Two texts share a topic with probability at least the Jaccard similarity of their long words. Returns null if the
    text has no word of seven or more letters.
    """
    long_words = F.regexp_extract_all(text, F.lit(r"\p{L}{7,}"), 0)
    return F.pmod(
        F.array_min(F.transform(long_words, lambda word: F.xxhash64(word))),
        F.lit(num_topics),
    )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_count: Column | str,
    token_share: float,
    labels: Mapping[str, Column] | None = None,
    seed: int = 0,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Sample documents so that, in expectation, they contain ``token_share`` of the tokens and meet all targets.

    ``targets`` is keyed by label name, which refers to a column of ``docs`` or an expression in ``labels``.
    Returns one row per input row: the ``document`` (a struct, to avoid column name collisions), its ``cell``,
    ``n_tokens``, ``probability`` and a ``sampled`` flag.

    Sampling is without replacement, so a value with too few tokens is fully included and falls short of its target.
    A null label is treated as a regular value. Rows with a null or zero token count are never sampled. Sampling is
    deterministic, based on a hash of the seed and ``doc_id`` (or ``text`` if the id is null). Duplicate rows get the
    same outcome, and all of their tokens count. Documents are counted and sampled whole, regardless of length.
    Empty input returns an empty DataFrame. See :func:`fit_sampling_probabilities` for ``max_sweeps``.
    """
    cell = F.struct(
        *(
            (labels or {}).get(name, F.col(name)).cast("string").alias(name)
            for name in targets
        )
    )
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    labelled_df = docs.select(
        F.struct("*").alias("document"),
        cell.alias("cell"),
        F.greatest(token_count, F.lit(0)).cast("long").alias("n_tokens"),
        (F.shiftrightunsigned(doc_hash, 11) / 2.0**53).alias("draw"),
    )
    cells_df = fit_sampling_probabilities(
        labelled_df.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")),
        targets,
        token_share,
        max_sweeps,
    )
    probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0)
    return (
        skew_join(labelled_df, cells_df.select("cell", "probability"), "cell", "left")
        .withColumn("probability", probability)
        .select(
            "document",
            "cell",
            "n_tokens",
            "probability",
            (F.col("draw") < F.col("probability")).alias("sampled"),
        )
    )


def fit_sampling_probabilities(
    cells_df: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a sampling ``probability`` for each ``cell`` with a positive ``tokens`` count.

    Weights may exceed 1 but probabilities are clipped to 1, so unsaturated cells compensate for saturated ones.
    Raises ``DataError`` if the weights have not converged after ``max_sweeps`` iterations.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs at least one target, and a token share above 0 and at most 1."
        )
    cells_df = checkpoint(cells_df.where(F.col("tokens") > 0))
    num_partitions = choose_task_count(cells_df)
    cells_df = cells_df.coalesce(num_partitions)
    token_budget = token_share * (cells_df.agg(F.sum("tokens")).first()[0] or 0)
    target_marginals = {
        name: _target_tokens(cells_df, name, target, token_budget)
        for name, target in targets.items()
    }
    probability = F.least("weight", F.lit(1.0))
    cells_df = cells_df.withColumn("weight", F.lit(float(token_share)))
    for _ in range(max_sweeps):
        cells_df = cells_df.withColumn("before", probability)
        for name in targets:
            cells_df = cells_df.withColumn("value", F.array(F.col("cell")[name]))
            marginals_df = cells_df.groupBy("value").agg(
                F.sum("tokens").alias("available"),
                F.sum(F.col("tokens") * probability).alias("expected"),
            )
            factors_df = marginals_df.select(
                "value",
                F.try_divide(target_marginals[name], "expected").alias("factor"),
            )
            scaled_weight = F.least(
                F.col("weight") * F.coalesce("factor", F.lit(0.0)), F.lit(_MAX_WEIGHT)
            )
            cells_df = cells_df.join(factors_df, "value").select(
                "cell", "tokens", "before", scaled_weight.alias("weight")
            )
        token_delta = F.sum(F.col("tokens") * F.abs(probability - F.col("before")))
        cells_df, metrics = checkpoint_observing(cells_df, moved=token_delta)
        cells_df = cells_df.coalesce(num_partitions)
        if (metrics.get("moved") or 0) <= TOLERANCE * token_budget:
            return cells_df.select("cell", "tokens", probability.alias("probability"))
    raise DataError(
        f"Raking has not settled after {max_sweeps} sweeps. The targets may contradict each other."
    )


def build_mixture_report(mixture_df: DataFrame) -> DataFrame:
    """Sum the available, expected and sampled tokens per ``label`` and ``value`` of a :func:`sample_mixture` result."""
    metrics = {
        "available_tokens": F.col("n_tokens"),
        "expected_tokens": F.col("n_tokens") * F.col("probability"),
        "sampled_tokens": F.col("n_tokens") * F.col("sampled").cast("int"),
    }
    cells_df = checkpoint(
        mixture_df.groupBy("cell").agg(
            *(F.sum(expr).alias(name) for name, expr in metrics.items())
        )
    )
    unpivoted_df = union_all(
        cells_df.select(
            F.lit(name).alias("label"), F.col("cell")[name].alias("value"), *metrics
        )
        for name in mixture_df.schema["cell"].dataType.names
    )
    return unpivoted_df.groupBy("label", "value").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _target_tokens(
    cells_df: DataFrame, label: str, target: Target, token_budget: float
) -> Column:
    """Return a ``value``'s target token count given its ``available`` tokens. Observed values split the full budget."""
    if isinstance(target, TemperatureTarget):
        weight = F.pow("available", F.lit(target.exponent))
    else:
        if min(target.values(), default=0) < 0:
            raise ValueError(f"The target weights of {label} must not be negative.")
        weight_cases = (
            F.when(F.col("value")[0].eqNullSafe(value), float(share))
            for value, share in target.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    marginals_df = cells_df.groupBy(F.array(F.col("cell")[label]).alias("value")).agg(
        F.sum("tokens").alias("available")
    )
    total_weight = marginals_df.agg(F.sum(weight)).first()[0]
    return weight * (token_budget / total_weight if total_weight else 0.0)
