"""A Bloom filter built from SQL functions, so it can be used in a persistent view. Spark's own is not exposed to SQL.

All bits of a key fall in one 64-bit word, so a lookup needs one memory access (Putze, Sanders and Singler, 2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import fits_broadcast, materialize_if_needed
from rootward.scale.skew import skew_join

# The filter is sent to every task that probes it, so its size is capped at 32 MB.
MIN_WORDS, MAX_WORDS = 2**14, 2**22

# At this many keys per word, the false positive rate is 1 in 200. At one key per word, it is 1 in 7000.
MAX_KEYS_PER_WORD = 4

_BITS_PER_KEY = 4
_PAGE_BITS = 12


@dataclass(frozen=True)
class BloomFilter:
    """The parameters of a Bloom filter over the ``keys`` columns. ``words`` must be a power of two."""

    keys: Sequence[str]
    words: int

    @classmethod
    def sized_for(cls, keys: Sequence[str], num_keys: int) -> BloomFilter:
        return cls(
            keys, min(max(1 << (num_keys // 2).bit_length(), MIN_WORDS), MAX_WORDS)
        )

    @property
    def capacity(self) -> int:
        """The key count above which false positives become increasingly common. There are never false negatives."""
        return self.words * MAX_KEYS_PER_WORD

    def build(self, rows: DataFrame) -> DataFrame:
        """Build the filter for ``rows`` as one row with a ``bits`` array, aggregated in pages to keep it compact."""

        def collect_sorted(index_col: str, value_col: str) -> Column:
            return F.sort_array(F.collect_list(F.struct(index_col, value_col)))[
                value_col
            ]

        masks_df = rows.selectExpr(f"{self._word()} AS word", f"{self._mask()} AS mask")
        zero_words_df = rows.sparkSession.range(self.words).select(
            "id", F.lit(0).cast("long")
        )
        words_df = (
            masks_df.union(zero_words_df)
            .groupBy("word")
            .agg(F.bit_or("mask").alias("mask"))
        )
        page = F.shiftright("word", _PAGE_BITS).alias("page")
        pages_df = words_df.groupBy(page).agg(
            collect_sorted("word", "mask").alias("bits")
        )
        return pages_df.agg(F.flatten(collect_sorted("page", "bits")).alias("bits"))

    def may_hold(self, table: str) -> str:
        """Return a SQL predicate that is true for every key in the filter stored in ``table``, and false for nulls."""
        not_null = " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
        return f"({not_null} AND ({self._mask()} & ~(SELECT bits FROM {table})[{self._word()}]) = 0)"

    def _word(self) -> str:
        return f"(shiftright(xxhash64({', '.join(self.keys)}), 32) & {self.words - 1})"

    def _mask(self) -> str:
        offsets = (
            f"int(shiftright(xxhash64({', '.join(self.keys)}), {6 * bit}) & 63)"
            for bit in range(_BITS_PER_KEY)
        )
        return f"({' | '.join(f'shiftleft(1L, {offset})' for offset in offsets)})"


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, in one scan and without a full shuffle of ``rows``.

    A small key set is broadcast. A large one is used to build a Bloom filter, and only the rows that pass it are
    joined. Null keys never match.
    """
    keys = materialize_if_needed(keys)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi").select(
            *rows.columns
        )
    bloom = BloomFilter.sized_for(keys.columns, keys.count())
    prefilter_sql = f"SELECT * FROM {{rows}} WHERE {bloom.may_hold('{bits}')}"
    candidates_df = checkpoint(
        rows.sparkSession.sql(
            prefilter_sql, rows=rows, bits=checkpoint(bloom.build(keys))
        )
    )
    return skew_join(candidates_df, keys, keys.columns, "left_semi").select(
        *rows.columns
    )
