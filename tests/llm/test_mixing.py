"""Test raking (iterative proportional fitting) weights against their targets and a dense NumPy reference."""

from random import Random

import numpy as np
import pytest

from rootward.errors import DataError
from rootward.llm.mixing import (
    TemperatureTarget,
    lexical_topic,
    sample_mixture,
    build_mixture_report,
)
from tests.building import make_df
from tests.comparing import get_physical_plan
from tests.llm.texts import documents, generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string, tokens long"
SOURCES = ["web", "books", None]
LANGUAGES = ["en", "de"]


def test_mixture_meets_target_marginals_and_matches_dense_reference(spark):
    rng, rows = Random(1), []
    for doc_id in range(12_000):
        source = rng.choices(SOURCES, [6, 2, 2])[0]
        lang = rng.choices(LANGUAGES, [3 if source == "web" else 2, 1])[0]
        rows.append((doc_id, "", source, lang, rng.randint(1, 200)))
    targets = {
        "source": {"web": 2, "books": 1, None: 1, "absent": 9},
        "lang": TemperatureTarget(0.5),
    }
    mixture_df = sample_mixture(
        documents(spark, rows, DOCUMENTS_SCHEMA), targets, "tokens", 0.3
    )
    assert "Python" not in get_physical_plan(mixture_df)

    token_counts = np.zeros((3, 2))
    for _, _, source, lang, tokens in rows:
        token_counts[SOURCES.index(source), LANGUAGES.index(lang)] += tokens
    source_targets, lang_targets = (
        0.3 * token_counts.sum() * w / w.sum()
        for w in (np.array([2, 1, 1]), np.sqrt(token_counts.sum(axis=0)))
    )
    fitted = token_counts.copy()
    for _ in range(100):
        fitted *= (source_targets / fitted.sum(axis=1))[:, None]
        fitted *= lang_targets / fitted.sum(axis=0)
    for (source, lang), probability in (
        mixture_df.select("cell", "probability").distinct().collect()
    ):
        assert probability == pytest.approx(
            (fitted / token_counts)[SOURCES.index(source), LANGUAGES.index(lang)],
            rel=1e-3,
        )
    sampled_tokens = {
        row.value: row.sampled_tokens
        for row in build_mixture_report(mixture_df).collect()
    }
    assert sampled_tokens == pytest.approx(
        dict(zip(SOURCES + LANGUAGES, [*source_targets, *lang_targets])), rel=0.08
    )


def test_handles_rare_and_unlisted_sources_and_empty_and_duplicate_rows(spark):
    rows = [(n, "", "web", None, 10) for n in range(98)] + [
        (200, "", "books", None, 10),
        (201, "", "spam", None, 10),
    ]
    rows += [
        (202, None, "web", None, None),
        (203, "", "void", None, 0),
        *[(None, "same", "web", None, 10)] * 100,
    ]
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)
    mixture_df = sample_mixture(
        docs, {"source": {"web": 1, "books": 1, "void": 1}}, "tokens", 0.5
    )
    assert mixture_df.select("document.*").columns == docs.columns
    actual = mixture_df.select("document.doc_id", "probability", "sampled").collect()
    sampling_by_id = {row[0]: row[1:] for row in actual}
    assert len(actual) == len(rows) and len(set(actual)) == len(sampling_by_id)
    assert [sampling_by_id[n] for n in range(200, 204)] == [
        (1, True),
        (0, False),
        (0, False),
        (0, False),
    ]
    assert sampling_by_id[0][0] == pytest.approx(500 / 1980)


def test_empty_input(spark):
    assert (
        sample_mixture(
            documents(spark, [], DOCUMENTS_SCHEMA),
            {"lang": TemperatureTarget(0)},
            "tokens",
            1,
        ).collect()
        == []
    )


def test_lexical_topic_depends_only_on_vocabulary(spark):
    text = generate_prose(20_000, 1)
    texts = [text, " ".join(reversed(text.split())), "all too short", None]
    topics = [
        topic
        for (topic,) in make_df(spark, zip(texts), "text string")
        .select(lexical_topic("text", 8))
        .collect()
    ]
    assert topics[0] == topics[1] in range(8) and topics[2:] == [None, None]


def test_raises_when_weights_do_not_converge(spark):
    docs = documents(
        spark,
        [
            (1, "", "web", "en", 90),
            (2, "", "web", "de", 10),
            (3, "", "books", "de", 50),
        ],
        DOCUMENTS_SCHEMA,
    )
    with pytest.raises(DataError, match="not settled after 2 sweeps"):
        sample_mixture(
            docs,
            {"source": TemperatureTarget(0), "lang": TemperatureTarget(0)},
            "tokens",
            0.2,
            max_sweeps=2,
        )
