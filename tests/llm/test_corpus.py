"""Test the conventions shared by all corpus operators."""

from pyspark.sql import functions as F

from rootward.llm.corpus import deduplicate_by_id
from tests.llm.texts import documents


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    def deduplicate(rows):
        docs = documents(spark, rows, "doc_id long, text string, source string")
        return deduplicate_by_id(
            docs.withColumn("tags", F.create_map("text", "source")), "doc_id", "text"
        ).collect()

    rows = [(1, "same", source) for source in ("web", None, "books", "news")] + [
        (1, "third", "web"),
        (None, "", ""),
    ]
    (row,) = deduplicate(rows)
    assert row.text == "same" and deduplicate(rows[::-1]) == deduplicate(
        rows[2:] + rows[:2]
    ) == [row]
