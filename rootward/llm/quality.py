"""Rule-based quality filtering using only built-in DataFrame functions.

The text is scanned once to build a metrics table with each document's statistics and a bitmask of the rules it
fails. Policies are versioned rule sets, so applying a different policy or running a rule ablation only takes
bitwise operations on that table and never rereads the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.llm.corpus import WORD_PATTERN, bind_once, coalesce_empty, split_words

# Each rule's failure condition, as SQL over the metrics. Position determines the bit, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teaser_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "insults": "500 * n_insults > n_words",
    "unfinished_lines": "100 * n_sentence_lines < 12 * n_lines",
    "too_many_words": "n_words > 100000",
}

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown cretin dimwit disgusting dumb dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid worthless"
).split()


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass. Published versions are immutable."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(*self.rules)


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
_FORMAT_RULES = (
    "odd_word_length",
    "many_symbols",
    "repeated_lines",
    "few_letters",
    "shouting",
    "bullet_list",
    "teaser_lines",
)
POLITE_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, *_FORMAT_RULES, "insults"))
STRICT_POLICY = QualityPolicy(
    3, (*POLITE_POLICY.rules, "unfinished_lines", "too_many_words")
)

# A word list cannot distinguish insults from harmless uses, so by default that rule is recorded but not enforced.
STANDARD_POLICY = QualityPolicy(4, BASE_POLICY.rules + _FORMAT_RULES)


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def compute_quality_metrics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics over the full ``text``, and ``failure_bits`` per row, intended to be persisted.

    Null or empty text has no words and fails ``too_few_words``. Rows are evaluated independently, so duplicate rows
    and null ids each get their own output row. A value exactly at a threshold passes. Other columns are ignored, and
    empty input gives empty output. The cost per document is that of sorting its words, however long it is.
    """
    return _evaluate_rules(docs_df, F.col("doc_id"))


def passes_policy(policy: QualityPolicy) -> Column:
    """Return a predicate that is true when a metrics row passes every rule in the policy."""
    return F.col("failure_bits").bitwiseAND(policy.mask) == 0


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules``, the comma-separated names of the failed policy rules."""
    failed_rules = (
        F.when(F.col("failure_bits").bitwiseAND(rule_mask(rule)) != 0, rule)
        for rule in policy.rules
    )
    return metrics_df.withColumns(
        {
            "kept": passes_policy(policy),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def filter_documents(
    docs_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, without a shuffle. All input columns are kept, whatever their names."""
    return (
        _evaluate_rules(docs_df, F.struct("*").alias("row"))
        .where(passes_policy(policy))
        .select("row.*")
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute how toggling each rule would change the policy's result. Empty input gives empty output.

    Returns one row per ``rule`` with its ``mask``, an ``in_policy`` flag and the number of ``failing_docs``.
    ``decided_docs`` and ``decided_words`` count only the failing documents that pass every other rule in the policy.
    ``fails_with`` is the bitmask of other rules failed by any failing document, and ``always_fails_with`` is the
    bitmask of those failed by all of them.
    """
    counts_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_masks = F.create_map(
        *(
            col
            for rule in RULES
            for col in (F.lit(rule), F.lit(rule_mask(rule)).cast("long"))
        )
    )
    failure_bits = F.col("failure_bits")
    mask = F.col("mask")
    fails_rule = failure_bits.bitwiseAND(mask) != 0
    is_sole_failure = failure_bits.bitwiseAND(mask.bitwiseOR(policy.mask)) == mask
    return (
        counts_df.select("*", F.explode(rule_masks).alias("rule", "mask"))
        .groupBy("rule", "mask", (mask.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(F.when(is_sole_failure, F.col("docs")).otherwise(0)).alias(
                "decided_docs"
            ),
            F.sum(F.when(is_sole_failure, F.col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            F.bit_or(F.when(fails_rule, failure_bits.bitwiseXOR(mask))).alias(
                "fails_with"
            ),
            F.bit_and(F.when(fails_rule, failure_bits.bitwiseXOR(mask))).alias(
                "always_fails_with"
            ),
        )
    )


def _evaluate_rules(docs_df: DataFrame, passthrough_col: Column) -> DataFrame:
    # Filters cannot be pushed below a generator, so the metrics are computed once however they are used downstream.
    metrics = bind_once(
        split_words("text"),
        lambda words: bind_once(
            _split_nonblank_lines("text"),
            lambda lines: _compute_text_stats(words, lines),
        ),
    )
    rule_bits = (
        F.when(F.expr(condition), rule_mask(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    metrics_df = docs_df.select(passthrough_col, F.inline(F.array(metrics)))
    return metrics_df.withColumn(
        "failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), rule_bits)
    )


def _split_nonblank_lines(text_col: str) -> Column:
    return F.filter(
        F.split(coalesce_empty(text_col), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def _compute_text_stats(words: Column, lines: Column) -> Column:
    text = coalesce_empty("text")

    def count_matching(strings: Column, pattern: str) -> Column:
        return F.size(F.filter(strings, lambda line: line.rlike(pattern)))

    line_ends = F.transform(
        lines, lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3))
    )
    insults = F.filter(
        words, lambda word: F.lower(F.btrim(word, F.lit(".,;:!?\"'()"))).isin(INSULTS)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_letters": F.length(text)
        - F.length(F.regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_insults": F.size(insults),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching(lines, r"\A\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching(line_ends, r"(\.\.\.|…)\z"),
        "n_sentence_lines": count_matching(line_ends, r"[.!?。\"”']\z"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent. Integers sort much faster than strings, so all trigrams are first sorted by
    hash and position, packed into one long. Only those with a duplicate hash are sorted again by text and position.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(3)]

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hash_entries = F.transform(
        start_words, lambda _, pos: F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos
    )
    hash_matches = _filter_duplicate_keys(
        hash_entries, lambda entry: F.shiftright(entry, 32)
    )
    candidate_positions = F.transform(hash_matches, lambda entry: F.pmod(entry, 2**32))
    text_entries = F.transform(
        candidate_positions, lambda pos: F.concat_ws(" ", *get_trigram(pos), pos)
    )
    duplicates = _filter_duplicate_keys(
        text_entries, lambda entry: F.substring_index(entry, " ", 3)
    )
    positions = F.transform(
        duplicates, lambda entry: F.substring_index(entry, " ", -1).cast("int")
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(positions, lambda pos: F.sequence(pos, pos + 2)))
        )
    )


def _filter_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. ``key_fn`` must return a prefix of the entry."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key_fn(entry).isin(
                key_fn(F.get(sorted_entries, index - 1)),
                key_fn(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return bind_once(F.sort_array(entries), filter_adjacent_duplicates)
