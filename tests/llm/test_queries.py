"""Test corpus reports against reference SQL, plain Python implementations and the tokenizer library."""

from collections import Counter
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from rootward.llm import queries, queries_sql, recipe
from rootward.llm.corpus import read_corpus
from tests.comparing import collect_row_counts
from tests.llm.texts import words


@pytest.mark.parametrize(
    "name", ["threshold_top_k", "repeated_passages", "site_boilerplate"]
)
def test_matches_sql(spark, medium_tables, name):
    result_df = getattr(queries, name)(spark, medium_tables)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_tables}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries_sql, name.upper()))
        assert result_df.columns == expected.columns
        assert collect_row_counts(result_df) == Counter(expected.fetchall())


def get_reference_token_ids(spark, data_dir, encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, encoder.end_id],
            "<u4",
        )
        for doc_id, text in sorted(
            read_corpus(spark, data_dir).select("doc_id", "text").collect()
        )
    }


def test_token_store_checksums_match_reference(spark, small_tables):
    token_ids = get_reference_token_ids(spark, small_tables, recipe.archive_encoder())
    offsets = np.cumsum([0, *map(len, token_ids.values())])
    expected = [
        (doc_id, start, len(token_ids[doc_id]), crc32(token_ids[doc_id]))
        for doc_id, start in zip(token_ids, offsets)
    ]
    assert sorted(queries.token_grammar(spark, small_tables).collect()) == expected


def test_packed_sequences_cover_all_tokens_contiguously_with_low_padding(
    spark, small_tables
):
    token_ids = get_reference_token_ids(spark, small_tables, recipe.training_encoder())
    sequence_lengths = Counter()
    for chunk in (
        queries.packed_sequences(spark, small_tables).orderBy("offset").collect()
    ):
        assert chunk.ids_crc32 == crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id] <= 1024 - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sum(map(len, token_ids.values()))
        == sequence_lengths.total()
        > 0.97 * 1024 * len(sequence_lengths)
    )


def test_best_two_fit_splits_only_long_documents_with_low_padding(spark, small_tables):
    token_ids = get_reference_token_ids(spark, small_tables, recipe.training_encoder())
    sequence_lengths = Counter()
    for chunk in (
        queries.best_two_fit_sequences(spark, small_tables).orderBy("offset").collect()
    ):
        doc_tokens = token_ids[chunk.doc_id]
        assert chunk.length == (
            2048 if chunk.piece else (len(doc_tokens) - 1) % 2048 + 1
        )
        assert chunk.ids_crc32 == crc32(
            doc_tokens[chunk.start : chunk.start + chunk.length]
        )
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id] <= 2048 - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sum(map(len, token_ids.values()))
        == sequence_lengths.total()
        > 2048 * (len(sequence_lengths) - 2)
    )


def test_site_boilerplate_matches_python_reference(spark, medium_tables):
    docs = read_corpus(spark, medium_tables).collect()
    lines = {
        doc.doc_id: [(line, line.strip(" \t\v\f\r")) for line in doc.text.split("\n")]
        for doc in docs
    }
    page_counts = Counter(doc.source for doc in docs)
    line_counts = Counter(
        (doc.source, stripped)
        for doc in docs
        for stripped in {stripped for _, stripped in lines[doc.doc_id] if stripped}
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= 5 and count > 0.02 * page_counts[key[0]]
    }
    retained_lines = {
        doc.doc_id: [
            line
            for line, stripped in lines[doc.doc_id]
            if (doc.source, stripped) not in boilerplate
        ]
        for doc in docs
    }
    cleaned = dict(
        queries.site_boilerplate(spark, medium_tables)
        .select("doc_id", "text")
        .collect()
    )
    assert boilerplate and cleaned == {
        doc_id: "\n".join(doc_lines) for doc_id, doc_lines in retained_lines.items()
    }


def test_raked_mixture_matches_python_reference(spark, medium_tables):
    texts = dict(read_corpus(spark, medium_tables).select("doc_id", "text").collect())
    rows = [
        row
        for row in queries.raked_mixture(spark, medium_tables).collect()
        if words(texts[row.doc_id])
    ]
    token_counts = np.array([len(words(texts[row.doc_id])) for row in rows])
    weights = np.full(len(rows), 0.5)
    budget = token_counts.sum() / 2
    delta = np.inf
    while delta > 1e-4 * budget:
        previous_probs = np.minimum(weights, 1)
        for column, exponent in {"source": 0.5, "lang": 0.7, "topic": 0.5}.items():
            _, group_ids = np.unique(
                [str(row[column]) for row in rows], return_inverse=True
            )
            shares = np.bincount(group_ids, token_counts) ** exponent
            factors = (
                budget
                * shares
                / shares.sum()
                / np.bincount(group_ids, token_counts * np.minimum(weights, 1))
            )
            weights = np.minimum(weights * factors[group_ids], 1e12)
        delta = token_counts @ np.abs(np.minimum(weights, 1) - previous_probs)
    assert (weights > 1).any() and [row.probability for row in rows] == pytest.approx(
        np.minimum(weights, 1)
    )
