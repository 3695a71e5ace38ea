"""Corpus table reader and helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` for ``documents``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words, in order and without normalization. Null text gives an empty array."""
    return F.regexp_extract_all(coalesce_empty(text), F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Keep the first row for each non-null id, ordered by ``order_column`` with nulls first.

    Ties are broken by the other columns cast to string, left to right, so the result is deterministic across runs and
    task retries. The ids are checked for duplicates first, to avoid shuffling the full table when there are none.
    """
    df = df.where(F.col(id_column).isNotNull())
    if (
        df.groupBy(F.col(id_column).alias("id"))
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        return df
    tiebreak_columns = (
        name.replace("`", "``")
        for name in df.columns
        if name not in (id_column, order_column)
    )
    sort_key = F.struct(
        order_column, *(F.col(f"`{name}`").cast("string") for name in tiebreak_columns)
    )
    packed_df = df.select(
        F.col(id_column).alias("id"),
        sort_key.alias("order"),
        F.struct("*").alias("row"),
    )
    return (
        packed_df.groupBy("id")
        .agg(F.min_by("row", "order").alias("row"))
        .select("row.*")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, for operators whose output identifies documents by id.

    Null text becomes an empty string. Rows with a null id are dropped, and duplicate ids are resolved by keeping
    the text that sorts first.
    """
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), coalesce_empty("text").alias("text")),
        "doc_id",
        "text",
    )
