"""Whole reports on tables with nulls, repeated rows and clashing columns. The rows are made up for the tests."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rootward.llm import queries
from tests.building import make_arrow_table
from tests.comparing import collect_row_counts
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

TEXTS = [*(generate_prose(80, n % 20) for n in range(24)), *EDGE_CASE_TEXTS]
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        [(n, text, "en", f"site{n % 2}", 1) for n, text in enumerate(TEXTS)],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(n, "//a.example", f"<p>{generate_prose(40, n)}") for n in range(5)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [
            (50 * n, [x, 0.5] * 32)
            for n, x in enumerate(
                [0, 1, None, float("nan"), float("inf"), *[0, 1, 2] * 5]
            )
        ],
    ),
}
REPORTS = [
    queries.token_grammar,
    queries.threshold_top_k,
    queries.main_text,
    queries.repeated_passages,
    queries.site_boilerplate,
    queries.raked_mixture,
    queries.quality_ledger,
    queries.packed_sequences,
    queries.jaccard_classes,
    queries.best_two_fit_sequences,
    queries.ptolemaic_clusters,
    corpus_pipeline.run,
]


def write_edge_case_tables(output_dir, extra_columns):
    """Write each table with a duplicate row, an all-null row, and one row per column with that column set to null."""
    for name, (schema, rows) in TABLES.items():
        num_columns = len(rows[0])
        rows_with_null = [
            (*rows[index][:index], None, *rows[index][index + 1 :])
            for index in range(num_columns)
        ]
        table = make_arrow_table(
            [*rows, rows[-1], (None,) * num_columns, *rows_with_null], schema
        )
        for column in sorted(extra_columns - set(table.column_names)):
            table = table.append_column(column, pa.array(["extra"] * len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def plain_and_clashing(tmp_path_factory):
    """Write the tables twice: with the base schema, and with an extra column per quoted name in the package source."""
    source_files = [
        *Path(queries.__file__).parent.glob("*.py"),
        Path(corpus_pipeline.__file__),
    ]
    quoted_names = {
        name
        for path in source_files
        for name in re.findall(r'"([a-z_]+)"', path.read_text("utf-8"))
    }
    return [
        write_edge_case_tables(tmp_path_factory.mktemp("odd"), extra_columns)
        for extra_columns in (set(), quoted_names | {"_salt", "a.b"})
    ]


@pytest.mark.parametrize("report", REPORTS)
def test_extra_columns_do_not_affect_results(spark, plain_and_clashing, report):
    baseline_df, extra_columns_df = (
        report(spark, data_dir) for data_dir in plain_and_clashing
    )
    expected = collect_row_counts(baseline_df)
    assert (
        expected
        and collect_row_counts(extra_columns_df.select(*baseline_df.columns))
        == expected
    )
