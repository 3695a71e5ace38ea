"""Tests for boilerplate removal by per-site line frequency, with hand-computed expected results."""

from collections import Counter

import pytest

from rootward.llm import boilerplate
from rootward.llm.boilerplate import drop_boilerplate, extract_host
from tests.building import make_df
from tests.comparing import collect_row_counts
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, documents
from tests.measuring import QueryRun

PAGES_SCHEMA = "doc_id long, text string, site string"
LONG_TEXT = "\n".join(f"line {n}" for n in range(30_000))

# (input page, expected text, expected number of dropped lines) for ratio=0.5 and min_pages=2.
CASES = [
    ((1, "Menu\nfirst\n\nHalf\nMenu", "a"), "first\n\nHalf", 2),
    ((2, " Menu \r\n\nHalf\ntwice\ntwice", "a"), "\nHalf\ntwice\ntwice", 1),
    ((3, "Menu", "a"), "", 1),
    ((4, f"Half\n\n{LONG_TEXT}\nMenu", "a"), f"Half\n\n{LONG_TEXT}", 1),
    ((5, None, "a"), None, 0),
    ((6, "", "a"), "", 0),
    ((7, "Menu", "b"), "Menu", 0),
    ((None, "Again\nmenu", None), "menu", 1),
    ((8, "Again", None), "", 1),
    ((8, "Again", None), "", 1),
    ((8, "other\nAgain", None), "other", 1),
]


def test_drops_only_lines_repeated_within_a_site(spark, either_strategy):
    pages_df = documents(spark, [page for page, *_ in CASES], PAGES_SCHEMA)
    cleaned_df = drop_boilerplate(pages_df, "site", ratio=0.5, min_pages=2)
    assert cleaned_df.columns == [*pages_df.columns, "n_lines_dropped"]
    extra_values = ["extra"] * len(CONFLICTING_COLUMN_NAMES)
    assert collect_row_counts(cleaned_df) == Counter(
        (page[0], text, page[2], *extra_values, n_dropped)
        for page, text, n_dropped in CASES
    )


@pytest.mark.parametrize("bound", [30, 29])
def test_shuffles_texts_only_above_max_shipped_lines(spark, monkeypatch, bound):
    monkeypatch.setattr(boilerplate, "MAX_SHIPPED_LINES", bound)
    rows = [
        (n, f"menu {n % 30}\nown {n}\n\nmenu {n + 1}", f"site {n % 30}")
        for n in range(300)
    ]
    run = QueryRun(drop_boilerplate(make_df(spark, rows, PAGES_SCHEMA), "site"))
    assert sorted(run.rows) == [
        (n, text.split("\n", 1)[1], site, 1) for n, text, site in rows
    ]
    assert (run.shuffled_rows() == 0) == (bound == 30)


def test_leaves_pages_without_boilerplate_unchanged(spark):
    rows = [(1, "one\n\ntwo", "a"), (2, None, None)]
    assert sorted(
        drop_boilerplate(make_df(spark, rows, PAGES_SCHEMA), "site").collect()
    ) == [(*row, 0) for row in rows]


def test_handles_empty_input(spark):
    assert (
        drop_boilerplate(
            documents(spark, [], PAGES_SCHEMA), extract_host("site")
        ).collect()
        == []
    )


def test_extracts_normalized_host_from_url(spark):
    urls = [
        "https://WWW.Example.org:80/a?b",
        "http://me@blog.example.org#top",
        "//example.org",
        "no url",
        None,
    ]
    hosts = (
        make_df(spark, zip(urls), "url string").select(extract_host("url")).collect()
    )
    assert [host for (host,) in hosts] == [
        "example.org",
        "blog.example.org",
        "example.org",
        None,
        None,
    ]
