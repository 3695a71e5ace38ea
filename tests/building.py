"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rootward.sources.tables import COSTS_SCHEMA, SCHEMAS


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that the query planner has size statistics for it."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def links(
    spark: SparkSession, rows: Iterable[tuple], id_type: str = "string"
) -> DataFrame:
    """Create an adjacency list from ``(id, parentid)`` rows."""
    return make_df(spark, rows, f"id {id_type}, parentid {id_type}")


def make_posting(
    cost_center_id, amount, posting_date="2025-01-15", number=None, text=None
) -> tuple:
    decimal_amount = (
        None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    )
    return (
        number,
        posting_date and date.fromisoformat(posting_date),
        decimal_amount,
        cost_center_id,
        text,
    )


def postings(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a costs DataFrame from tuples of :func:`make_posting` arguments."""
    return make_df(spark, (make_posting(*row) for row in rows), COSTS_SCHEMA)


def change(
    number, effective_on, node_id, name=None, parent_id=None, deleted=False
) -> tuple:
    return (
        number,
        None,
        date.fromisoformat(effective_on),
        node_id,
        name,
        parent_id,
        deleted,
    )


def write_tables(directory: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
