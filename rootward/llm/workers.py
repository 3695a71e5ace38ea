"""Helpers for running this package's NumPy code on Spark executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rootward.scale.scratch import resolve_hadoop_path, get_shared_dir

Batches = Iterator[pa.RecordBatch]
Frames = Iterator[pd.DataFrame]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow``, shipping this package so that executors do not need it installed."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_frames(
    df: DataFrame, func: Callable[[Frames], Frames], schema: str
) -> DataFrame:
    """Run ``mapInPandas``, shipping this package so that executors do not need it installed."""
    _distribute_package(df.sparkSession)
    return df.mapInPandas(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this package and run ``applyInArrow``. Each group is loaded into memory, so the caller must bound its size."""
    _distribute_package(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Regroup rows in order, ending each batch as soon as ``column`` reaches ``target_bytes``.

    A fixed overhead is added per row so that empty values also count toward the batch size.
    """
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 64, dtype=np.int64
        )
        first_row, consumed_bytes = 0, 0
        while (
            last_row := int(
                np.searchsorted(end_offsets, consumed_bytes + remaining_bytes)
            )
        ) < len(batch):
            yield pa.concat_batches([*buffered, batch[first_row : last_row + 1]])
            buffered = []
            remaining_bytes = target_bytes
            first_row = last_row + 1
            consumed_bytes = end_offsets[last_row]
        if first_row < len(batch):
            buffered.append(batch[first_row:])
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _distribute_package(spark: SparkSession) -> None:
    """Ship the sources to the executors once per application. A zipped package was already shipped by ``--py-files``."""
    sc = spark.sparkContext
    zip_name = f"{_PACKAGE_DIR.name}-{sc.applicationId}.zip"
    if not _PACKAGE_DIR.is_dir() or any(
        file.endswith(zip_name) for file in sc.listFiles
    ):
        return
    with ZipFile(buffer := BytesIO(), "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    file_system, path = resolve_hadoop_path(
        spark, f"{get_shared_dir(spark)}/{zip_name}"
    )
    stream = file_system.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    file_system.deleteOnExit(path)
    sc.addPyFile(file_system.makeQualified(path).toString())
