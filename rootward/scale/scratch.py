"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

They are written as Parquet. Like ``DataFrame.checkpoint`` this cuts the lineage and survives the loss of
an executor. It also gives the planner the true size of the result, where a checkpoint would inherit an
estimate that multiplies with every join of a traversal, and later steps read only the columns they need.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rootward.errors import ConfigurationError

# Dictionary encoding can compress any number of duplicate rows into a few bytes, and the planner would broadcast them.
# Snappy alone compresses by at most about 20x, so the file size still bounds the uncompressed size.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_checkpoint_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rootward-"))
    return sc.getCheckpointDir()


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory. It is deleted on application exit at the latest."""
    scratch_dir = f"{get_shared_dir(spark)}/rootward-{uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the scratch directories created in a ``with`` block or decorated function when it exits.

    Use this for work that has written all its results to tables by then, such as a load or a micro-batch.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action in the block, instead of waiting for garbage collection.

    Use this for actions that write their result, in jobs whose shuffle files would otherwise accumulate on disk.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
    spark = df.sparkSession
    checkpoint_dir = create_scratch_dir(spark)
    df.write.mode("append").options(**_WRITE_OPTIONS).parquet(checkpoint_dir)
    checkpointed_df = spark.read.schema(df.schema).parquet(checkpoint_dir)
    _checkpoint_dirs[checkpointed_df] = checkpoint_dir
    return checkpointed_df


def release(checkpointed_df: DataFrame) -> None:
    """Delete a checkpoint that will not be read again. Pass the exact DataFrame returned by :func:`checkpoint`."""
    file_system, path = resolve_hadoop_path(
        checkpointed_df.sparkSession, _checkpoint_dirs.pop(checkpointed_df)
    )
    file_system.delete(path, True)


def checkpoint_observing(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, but also return aggregate metrics observed during the same write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpoint(observed_df), observation.get


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, such as the checkpoints of several iterations."""
    return reduce(DataFrame.unionByName, dfs)
