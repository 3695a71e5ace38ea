"""Small corpora. All their texts, the garbled ones too, are made up for the tests."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row id count words lines line place host page cell document draw n_tokens n_words probability sampled start "
    "length ids part route digest block class_id failure_bits kept dropped removed given topic match list a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  It's 12.50,  e.g.\n\nÉté\u00a0 naïve ΟΔΟΣ İstanbul e\u0301 \u0301x мир.",
    "Line.\r\nNext\u2003 \u3000雑費 🌳 \x00 \x1c ",
    "a <|endoftext|> b  <|endoftext|>\n<|startoftext|>c",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(length: int, seed: int | str) -> str:
    """Generate ``length`` random words, separated by spaces, punctuation and line breaks."""
    rng = Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghijklmnoü", k=rng.randint(2, 9)))
        for _ in range(length)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in random_words
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    return make_df(spark, rows, schema).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def with_edge_case_rows(texts: dict[int, str | None]) -> list[tuple]:
    """Return rows in descending ID order, plus a null ID, a duplicate row, and a duplicate ID whose text sorts last."""
    rows = sorted(texts.items(), reverse=True)
    return [(rows[0][0], "\U0010ffff"), *rows, rows[1], (None, rows[0][1])]
