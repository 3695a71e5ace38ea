"""Merge-on-read views that exclude superseded rows without shuffling the stored rows.

While the newer keys are small enough to broadcast, an anti-join excludes the superseded rows. Beyond that size, the
keys go into a Bloom filter. Only the rows that pass the filter are joined with the keys, once, and those still
current are copied to a small table. From then on, the view skips every row that passes the filter and reads that
table instead. This is exact, needs one scan and no join, and leaves only the keys of later batches to be broadcast.
Rows in the filter's last batch are never probed or copied, since none of the filter's keys can supersede them.

Both forms of the view return the same rows, so a job can safely fail before or after swapping one for the other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.scale.bloom import BloomFilter
from rootward.scale.scratch import checkpoint, checkpoint_observing, releasing_scratch
from rootward.scale.sizes import fits_broadcast
from rootward.scale.skew import skew_join
from rootward.sources.warehouse import BATCH_COLUMN, Table


class FilteredQuery(NamedTuple):
    """A query for the current rows. ``crowded`` means its Bloom filter is over capacity and compaction is due."""

    query: str
    crowded: bool


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


@dataclass(frozen=True)
class MergeOnReadView:
    """Builds view queries for ``table`` that exclude the ``rows`` whose ``keys`` occur in a later batch of ``newer``.

    Both are SQL queries with a ``batch_no`` column, which partitions ``newer``. Committed batches must be immutable.
    """

    table: Table
    rows: str
    newer: str
    keys: Sequence[str]

    def by_join(self) -> str:
        """Return the query for the current rows, using an anti-join and no Bloom filter."""
        return self._without_keys_after(-1, self.rows)

    def filtered_through(self) -> int:
        """Return the last batch covered by the view's Bloom filter, or -1 if there is no filter."""
        match = re.search(
            rf"\b{re.escape(str(self.table))}__keys([0-9]+)_", self.table.definition()
        )
        return int(match[1]) if match else -1

    def by_present_filter(self) -> str:
        """Return the query for the current rows, reusing the view's existing Bloom filter if it has one."""
        if (last_batch := self.filtered_through()) < 0:
            return self.by_join()
        pattern = rf"\b{re.escape(str(self.table))}__{{}}_[0-9a-f]+"
        definition = self.table.definition()
        bloom_table, retained_table = (
            re.search(pattern.format(kind), definition)[0]
            for kind in (f"keys{last_batch}", "standing")
        )
        (num_words,) = (
            self.table.spark.table(bloom_table).select(F.size("bits")).first()
        )
        return self._filtered(
            last_batch,
            BloomFilter(self.keys, num_words).may_hold(bloom_table),
            retained_table,
        )

    @releasing_scratch()
    def by_new_filter(
        self, arrange: Callable[[DataFrame], DataFrame] = _rebalance
    ) -> FilteredQuery | None:
        """Write a Bloom filter of all newer keys, or return None if the keys not yet covered can still be broadcast.

        :param arrange: sets the layout of the rows that pass the filter but are still current, before they are written.
        """
        spark, keys = self.table.spark, list(self.keys)
        uncovered_keys_df = spark.sql(self._keys_after(self.filtered_through()))
        if fits_broadcast(uncovered_keys_df) or uncovered_keys_df.isEmpty():
            return None
        latest_df = (
            spark.sql(self.newer)
            .groupBy(*keys)
            .agg(F.max(BATCH_COLUMN).alias("_latest"))
        )
        latest_df, metrics = checkpoint_observing(
            latest_df, keys=F.count("*"), through=F.max("_latest")
        )
        bloom = BloomFilter.sized_for(keys, metrics["keys"])
        last_batch = metrics["through"]
        bloom_table = self.table.write_version(
            bloom.build(latest_df), kind=f"keys{last_batch}_"
        )
        bloom_predicate = bloom.may_hold(bloom_table)

        candidates_df = checkpoint(
            spark.sql(
                f"SELECT * FROM ({self.rows}) WHERE {BATCH_COLUMN} < {last_batch} AND {bloom_predicate}"
            )
        )
        retained_df = skew_join(candidates_df, latest_df, keys, "left").where(
            f"_latest IS NULL OR _latest <= {BATCH_COLUMN}"
        )
        retained_table = self.table.write_version(
            arrange(retained_df.select(*candidates_df.columns)), kind="standing_"
        )
        return FilteredQuery(
            self._filtered(last_batch, bloom_predicate, retained_table),
            metrics["keys"] > bloom.capacity,
        )

    def _filtered(
        self, last_batch: int, bloom_predicate: str, retained_table: str
    ) -> str:
        non_candidates_sql = f"SELECT * FROM ({self.rows}) WHERE NOT ({BATCH_COLUMN} < {last_batch} AND {bloom_predicate})"
        retained_sql = (
            f"SELECT * FROM {retained_table} WHERE {BATCH_COLUMN} < {last_batch}"
        )
        return self._without_keys_after(
            last_batch, f"{non_candidates_sql} UNION ALL {retained_sql}"
        )

    def _keys_after(self, batch_no: int) -> str:
        # The planner knows the size of a partitioned table only when the query has a partition filter.
        return f"SELECT {', '.join(self.keys)}, {BATCH_COLUMN} FROM ({self.newer}) WHERE {BATCH_COLUMN} > {batch_no}"

    def _without_keys_after(self, batch_no: int, rows: str) -> str:
        join_condition = " AND ".join(
            [
                *(f"newer.{key} = held.{key}" for key in self.keys),
                f"newer.{BATCH_COLUMN} > held.{BATCH_COLUMN}",
            ]
        )
        return f"SELECT * EXCEPT ({BATCH_COLUMN}) FROM ({rows}) held ANTI JOIN ({self._keys_after(batch_no)}) newer ON {join_condition}"
