"""Joins that handle data skew by salting or broadcasting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import (
    MAX_BROADCAST_ROWS,
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    is_estimated_small,
    needs_shuffle,
    materialize_if_needed,
    get_shuffle_partitions,
)

SALT = "_salt"
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20

# Salts are hash-partitioned, so an even distribution needs several times more salts than partitions.
SALTS_PER_PARTITION = 8


class HotKeys:
    """Detects the join keys that would overload a shuffle partition and spreads their rows by salting.

    Hot keys are detected from a sample. A key that the sample misses is joined unsalted, so sampling
    affects only the balance of a join, never its result.
    """

    def __init__(self, rows: DataFrame, keys: StructType):
        self._key = F.xxhash64(*(F.col(key.name).cast(key.dataType) for key in keys))
        self._salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows)
        sample_df = rows.select(self._key.alias("key")).sample(SAMPLE_FRACTION, seed=0)
        frequent_df = (
            sample_df.rollup("key").count().where(F.col("count") >= MIN_SAMPLED_ROWS)
        )
        # A hot key fills more than half an average partition, so there are fewer than two hot keys per partition.
        max_hot_keys = 2 * get_shuffle_partitions(rows)
        key_counts = dict(frequent_df.orderBy(F.desc("count")).take(max_hot_keys + 1))
        hot_threshold = key_counts.pop(None, 0) / max_hot_keys
        self._hot = [key for key, count in key_counts.items() if count > hot_threshold]

    def __len__(self) -> int:
        return len(self._hot)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that spreads the rows of hot keys across all salts. Other rows get salt 0.

        The salt is a hash of the row and its partition ID. This spreads exact duplicates too and, unlike
        a random salt, is deterministic across task retries.
        """
        atomic_cols = [
            rows[field.name]
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salt = F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), F.lit(self._salts))
        return rows.withColumn(
            SALT, F.when(self._key.isin(self._hot), salt).otherwise(0)
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt, so that it matches the salted side of the join."""
        all_salts = F.sequence(F.lit(0), F.lit(self._salts - 1))
        salts = F.when(self._key.isin(self._hot), all_salts).otherwise(
            F.array(F.lit(0))
        )
        return rows.withColumn(SALT, F.explode(salts))

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join the skewed ``rows`` to ``lookup_df``, salting any hot keys."""
        if not self:
            return rows.join(lookup_df, keys, how)
        return (
            self.scatter(rows)
            .join(self.replicate(lookup_df), [*keys, SALT], how)
            .drop(SALT)
        )


def common_key_types(left: DataFrame, right: DataFrame, keys: list[str]) -> StructType:
    """Return the schema of the join keys, widened to common types so that both sides hash identically."""
    return left.select(*keys).union(right.select(*keys)).schema.toNullable()


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``rows.join(lookup_df, on, how)`` when the join keys of ``rows`` are skewed.

    A small ``rows`` cannot overload a task and is joined directly, and a small ``lookup_df`` is broadcast. Otherwise
    the hot keys of ``rows`` are salted. Detecting them takes an extra scan of the key columns, so ``rows`` is
    checkpointed first if it comes from a join or an aggregation.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as '{how}' would."
        )
    keys = [on] if isinstance(on, str) else list(on)
    if is_estimated_small(rows):
        return rows.join(lookup_df, keys, how)
    if is_estimated_small(lookup_df):
        # Without the broadcast hint, adaptive execution may fall back to a shuffle join, which would be unsalted.
        lookup_df = materialize_if_needed(lookup_df)
        if fits_broadcast(lookup_df):
            return rows.join(F.broadcast(lookup_df), keys, how)
    rows = checkpoint(rows) if needs_shuffle(rows) else rows
    return HotKeys(rows, common_key_types(rows, lookup_df, keys)).join(
        rows, lookup_df, keys, how
    )


def join_by_frequency(
    rows: DataFrame, lookup_df: DataFrame, key: str, frequency_col: str
) -> DataFrame:
    """Compute ``rows.join(lookup_df, key)``, where ``frequency_col`` of ``lookup_df`` holds each key's row count.

    The most frequent keys are broadcast, up to the broadcast limit, and only the rows of the other keys are shuffled.
    ``rows`` is read up to three times rather than checkpointed, so it should be cheap to read.
    """
    lookup_df = checkpoint(lookup_df)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key)
    max_broadcast_keys = min(
        MAX_BROADCAST_ROWS,
        lookup_df.count()
        * get_broadcast_threshold(lookup_df)
        // max(estimate_size_bytes(lookup_df), 1),
    )
    # Distinct frequencies sum to at most the total row count, so even 10^12 rows have fewer than 1.5 million of them.
    cumulative_keys = (
        F.sum("count").over(Window.orderBy(F.desc(frequency_col))).alias("keys")
    )
    histogram_df = (
        lookup_df.groupBy(frequency_col).count().select(frequency_col, cumulative_keys)
    )
    (cutoff,) = (
        histogram_df.where(F.col("keys") > max_broadcast_keys)
        .agg(F.max(frequency_col))
        .first()
    )
    is_frequent = F.col(frequency_col) > (cutoff or 0)
    frequent_df = F.broadcast(lookup_df.where(is_frequent))
    remaining_df = rows.dropna(subset=key).join(frequent_df, key, "left_anti")
    hot_keys = HotKeys(remaining_df, common_key_types(rows, lookup_df, [key]))
    return rows.join(frequent_df, key).unionByName(
        hot_keys.join(remaining_df, lookup_df.where(~is_frequent), [key])
    )
