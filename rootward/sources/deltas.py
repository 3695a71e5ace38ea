"""Merge-on-read warehouse tables, updated in small batches at a cost proportional to the batch size.

Each table's view merges two Parquet tables: the base table and the delta table, which has one partition per batch.
A batch is committed when its partition is registered in the catalog. A marker row in that partition holds the
batch name, so the data and the record that it was applied are committed atomically.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.scale.sizes import estimate_size_bytes, measured
from rootward.scale.skew import skew_join
from rootward.sources.superseding import MergeOnReadView
from rootward.sources.warehouse import BATCH_COLUMN, Table

# At this many batches, the deltas are compacted into one batch, or into the base if they exceed half its size.
MAX_DELTAS = 32

_MARKER = "applied_batch"


@dataclass(frozen=True)
class DeltaTable:
    """A table with one row per key. ``merges`` maps each non-key column to the SQL aggregate that merges it.

    :param visible: a SQL predicate that a merged row must satisfy to appear in the view.
    :param replacing: whether a key's deltas replace its base row (upsert). If so, reads never shuffle the base.
    """

    table: Table
    keys: Sequence[str]
    merges: Mapping[str, str]
    visible: str = "true"
    replacing: bool = False

    @classmethod
    def of_sums(
        cls,
        table: Table,
        keys: Sequence[str],
        columns: Sequence[str],
        visible: str = "true",
    ) -> DeltaTable:
        """Define an additive table, in which ``columns`` are summed per key across batches."""
        return cls(
            table, keys, {column: f"sum({column})" for column in columns}, visible
        )

    @classmethod
    def of_latest(
        cls,
        table: Table,
        keys: Sequence[str],
        columns: Sequence[str],
        visible: str = "true",
    ) -> DeltaTable:
        """Define an upsert table, which keeps the latest row for each key."""
        return cls(
            table,
            keys,
            {column: f"max_by({column}, {BATCH_COLUMN})" for column in columns},
            visible,
            replacing=True,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``, without merging or shuffling other rows."""
        keys = list(self.keys)
        backing_tables = self.table.stored_in()
        keys_df = measured(keys_df.select(*keys))
        if self.replacing or len(backing_tables) == 1:
            return skew_join(self.read(), keys_df, keys, "left_semi")
        matched_df = skew_join(
            self.table.spark.sql(self._unmerged(*backing_tables)),
            keys_df,
            keys,
            "left_semi",
        )
        return self.table.spark.sql(self._merged("{chosen}"), chosen=matched_df).where(
            self.visible
        )

    def holds(self, name: str) -> bool:
        """Return whether a batch with this name has already been applied."""
        delta_tables = self.table.stored_in()[1:] if self.table.exists() else []
        return any(
            not self.table.spark.table(deltas).where(F.col(_MARKER) == name).isEmpty()
            for deltas in delta_tables
        )

    def apply(self, rows: DataFrame, name: str | None = None) -> bool:
        """Merge a batch with one row per key and return True, or return False if batch ``name`` was already applied."""
        if name is not None and self.holds(name):
            return False
        spark = self.table.spark
        rows = rows.select(*self.keys, *self.merges)
        deltas = self._deltas_for(rows)
        if len(self.table.batches(deltas)) >= MAX_DELTAS:
            deltas = self.compact()
        marker_df = rows.sparkSession.range(
            int(name is not None), numPartitions=1
        ).select(F.lit(name).alias(_MARKER))
        batch_no = max(self.table.batches(deltas), default=0) + 1
        batch_df = rows.unionByName(marker_df, allowMissingColumns=True).withColumn(
            BATCH_COLUMN, F.lit(batch_no)
        )
        batch_df.write.insertInto(deltas, overwrite=True)
        spark.catalog.refreshTable(deltas)
        if self.replacing:
            self._keep_reads_cheap()
        return True

    def compact(self, into_base: bool = False) -> str:
        """Compact the deltas atomically and return the name of the Parquet table that receives future batches."""
        spark, (base, deltas) = self.table.spark, self.table.stored_in()
        retained_df = spark.table(deltas).where(F.col(_MARKER).isNotNull())
        # A partitioned table reports its actual size only when the query has a partition filter.
        delta_bytes = estimate_size_bytes(
            spark.table(deltas).where(F.col(BATCH_COLUMN) >= 0)
        )
        if into_base or 2 * delta_bytes > estimate_size_bytes(spark.table(base)):
            base = self.table.write_version(self.read())
        else:
            retained_df = retained_df.unionByName(
                spark.sql(self._merged(_changes_subquery(deltas))),
                allowMissingColumns=True,
            )
        deltas = self.table.write_version(
            retained_df.withColumn(BATCH_COLUMN, F.lit(0).cast("long")).hint(
                "rebalance"
            ),
            [BATCH_COLUMN],
        )
        self.table.publish(self._view(base, deltas))
        return deltas

    def _deltas_for(self, rows: DataFrame) -> str:
        """Get or create the delta table. A missing table starts empty, and a plain table becomes the base as is."""
        schema_ddl = rows.schema.toNullable().toDDL()
        if not self.table.exists():
            self.table.create(schema_ddl)
        base, *delta_tables = self.table.stored_in()
        if not delta_tables:
            delta_tables = [
                self.table.create_version(
                    f"{schema_ddl}, {_MARKER} string, {BATCH_COLUMN} bigint",
                    [BATCH_COLUMN],
                )
            ]
            self.table.publish(self._view(base, *delta_tables))
        return delta_tables[0]

    def _keep_reads_cheap(self) -> None:
        base, deltas = self.table.stored_in()
        if filtered_query := self._superseding(base, deltas).by_new_filter():
            self.table.publish(self._view(base, deltas, filtered_query.query))
            if filtered_query.crowded:
                self.compact(into_base=True)

    def _superseding(self, base: str, deltas: str) -> MergeOnReadView:
        base_sql = f"SELECT {self._columns()}, -1L AS {BATCH_COLUMN} FROM {base}"
        return MergeOnReadView(
            self.table, base_sql, _changes_subquery(deltas), self.keys
        )

    def _view(self, base: str, deltas: str, unchanged_sql: str | None = None) -> str:
        if self.replacing:
            unchanged_sql = unchanged_sql or self._superseding(base, deltas).by_join()
            merged_sql = (
                f"{unchanged_sql} UNION ALL {self._merged(_changes_subquery(deltas))}"
            )
        else:
            merged_sql = self._merged(f"({self._unmerged(base, deltas)})")
        return f"SELECT * FROM ({merged_sql}) WHERE {self.visible}"

    def _unmerged(self, base: str, deltas: str) -> str:
        return f"SELECT {self._columns()} FROM {base} UNION ALL SELECT {self._columns()} FROM {_changes_subquery(deltas)}"

    def _merged(self, rows: str) -> str:
        keys = ", ".join(self.keys)
        aggregates = ", ".join(f"{sql} AS {name}" for name, sql in self.merges.items())
        return f"SELECT {keys}, {aggregates} FROM {rows} GROUP BY {keys}"

    def _columns(self) -> str:
        return ", ".join([*self.keys, *self.merges])


def _changes_subquery(deltas: str) -> str:
    return f"(SELECT * FROM {deltas} WHERE {_MARKER} IS NULL)"
