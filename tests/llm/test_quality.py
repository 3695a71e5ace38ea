"""Measurements against plain Python, and policies on the ledger. Junk and insults are made up for the tests."""

import re
from collections import Counter
from random import Random

import pytest

from rootward.llm import quality, queries
from rootward.llm.corpus import read_corpus
from rootward.scale.scratch import checkpoint
from tests.comparing import get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, words

HIGH_QUALITY_TEXT = generate_prose(200, 1)
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_prose(49, 2),
    "repeated_phrases": " ".join(words(generate_prose(30, 3)) * 2),
    "odd_word_length": " ".join(word * 5 for word in words(HIGH_QUALITY_TEXT)),
    "many_symbols": HIGH_QUALITY_TEXT.replace(" ", "# "),
    "repeated_lines": " ".join(words(HIGH_QUALITY_TEXT)) + "\nagain" * 9,
    "few_letters": HIGH_QUALITY_TEXT.replace(" ", "12345 "),
    "shouting": HIGH_QUALITY_TEXT.upper(),
    "bullet_list": "- " + HIGH_QUALITY_TEXT.replace("\n", "\n - "),
    "teaser_lines": HIGH_QUALITY_TEXT.replace("\n", ".. \n"),
    "insults": f"{HIGH_QUALITY_TEXT} You Idiot!",
}


def compute_base_metrics(text):
    all_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(all_words, all_words[1:], all_words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(all_words),
        sum(map(len, all_words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "a a a",
        "a a a a",
        "x\n x\nx\n \n \nx\r",
        f"{generate_prose(15_000, 0)}\n" * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "🌳\n", "<\t", "\n"], k=length))
        for length in range(60)
    ]
    metrics_df = quality.compute_quality_metrics(
        documents(spark, [(None, text) for text in texts])
    )
    assert [row[1:6] for row in metrics_df.collect()] == [
        compute_base_metrics(text) for text in texts
    ]


@pytest.fixture(scope="module")
def planted(spark):
    boundary_text = " ".join(
        words(generate_prose(25, 4)) * 2 + words(generate_prose(50, 5))
    )
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        HIGH_QUALITY_TEXT,
        HIGH_QUALITY_TEXT,
        generate_prose(50, 6),
        boundary_text,
        LOW_QUALITY_TEXTS["insults"].upper(),
        None,
    ]
    return documents(spark, enumerate(texts))


def test_each_rule_flags_its_target_defect(planted):
    results = quality.apply_policy(
        quality.compute_quality_metrics(planted), quality.POLITE_POLICY
    ).collect()
    assert [row.failed_rules for row in results] == [
        *LOW_QUALITY_TEXTS,
        "",
        "",
        "",
        "",
        "shouting,insults",
        "too_few_words",
    ]
    assert all(row.kept == (not row.failed_rules) for row in results)


def test_filter_preserves_columns_without_python_udf_or_shuffle(spark, planted):
    filtered_df = quality.filter_documents(planted, quality.POLITE_POLICY)
    assert filtered_df.collect() == planted.collect()[len(LOW_QUALITY_TEXTS) : -2]
    assert not re.search("Python|Exchange", get_physical_plan(filtered_df))
    assert quality.filter_documents(documents(spark, [])).collect() == []


def test_ablation_matches_effect_of_toggling_rule(planted):
    metrics_df = checkpoint(quality.compute_quality_metrics(planted))
    failure_bits = [row.failure_bits for row in metrics_df.collect()]
    policy_mask = quality.STANDARD_POLICY.mask
    ablations = {
        row.rule: row for row in quality.compute_rule_ablations(metrics_df).collect()
    }
    assert ablations.keys() == quality.RULES.keys()
    for row in ablations.values():
        assert row.failing_docs == sum(bool(bits & row.mask) for bits in failure_bits)
        assert row.decided_docs == sum(
            bool(bits & policy_mask) != bool(bits & (policy_mask ^ row.mask))
            for bits in failure_bits
        )
    assert (
        ablations["shouting"].fails_with,
        ablations["shouting"].always_fails_with,
    ) == (quality.rule_mask("insults"), 0)
    assert quality.compute_rule_ablations(metrics_df.limit(0)).collect() == []


def test_drops_low_quality_and_keeps_clean_documents_in_sample_corpus(
    spark, small_tables
):
    texts = dict(read_corpus(spark, small_tables).select("doc_id", "text").collect())
    rows = {
        row.doc_id: row for row in queries.quality_ledger(spark, small_tables).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == {
        doc_id: compute_base_metrics(texts[doc_id]) for doc_id in texts
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows.values()
    )
    for doc_id, is_good, is_toxic in read_corpus(
        spark, small_tables, "labels"
    ).collect():
        assert is_toxic or rows[doc_id].kept == bool(
            is_good and not rows[doc_id].base_failed
        )


def test_default_policy_flags_but_keeps_benign_use_of_blocklisted_word(spark):
    metrics_df = quality.compute_quality_metrics(
        documents(spark, [(1, f"{generate_prose(60, 2)} The clown juggled.")])
    )
    (result,) = quality.apply_policy(metrics_df).collect()
    assert (result.kept, result.failure_bits) == (True, quality.rule_mask("insults"))
