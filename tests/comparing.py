"""Helpers for comparing Spark results with DuckDB query results or expected rows, as multisets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from rootward.sources.tables import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for every input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each row, converting rows and array values to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, *extra_expectations: Iterable[tuple]
) -> None:
    """Assert that ``df`` matches the SQL result's schema and rows, and the rows of each extra expectation."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        assert df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        assert_rows_equal(df, relation.fetchall(), *extra_expectations)


def assert_rows_equal(df: DataFrame, *expectations: Iterable[tuple]) -> None:
    """Assert that ``df`` has the same rows as each expectation, in any order. Doubles are compared with a tolerance."""
    actual_rows = list(zip(*(column.to_pylist() for column in df.toArrow().columns)))
    double_indices = [
        index for index, (_, dtype) in enumerate(df.dtypes) if dtype == "double"
    ]

    def mask_doubles(row: tuple) -> tuple:
        return tuple(
            value is None if index in double_indices else value
            for index, value in enumerate(row)
        )

    for expected_rows in map(list, expectations):
        actual = Counter(map(mask_doubles, actual_rows))
        expected = Counter(map(mask_doubles, expected_rows))
        rows_match = actual == expected
        assert (
            rows_match
        ), f"surplus {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"
        for index in double_indices:
            actual, expected = (
                {mask_doubles(row): row[index] or 0.0 for row in rows}
                for rows in (actual_rows, expected_rows)
            )
            assert actual == pytest.approx(expected, rel=1e-9, abs=1e-6)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
