"""Atomic replacement of multiple tables in a layer.

A catalog can alter only one view at a time. The tables' views are therefore temporarily redirected to a single
switch view, which combines their current contents. Pointing the switch view at the new contents updates the data
and schema of every table at once, for SQL readers too. Each view is then pointed directly at its new content.

Only that swap changes what readers see, so a failure at any point leaves one complete release. A layer does not
support concurrent releases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rootward.sources.warehouse import (
    Table,
    drop_unused_switch_views,
    new_switch_view_name,
    get_view_query,
)


class Release:
    """Staged contents for tables in one layer, invisible to readers until :meth:`publish` is called."""

    def __init__(self) -> None:
        self._staged: dict[Table, str] = {}

    def stage(
        self,
        table: Table,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
        notes: Mapping[str, str] | None = None,
        buckets: int | None = None,
    ) -> DataFrame:
        """Write and stage the next version of a table. Return the stored data, for deriving downstream tables."""
        version = table.write_version(
            df, partition_by, notes, bucket_by, buckets=buckets
        )
        self.stage_query(table, f"SELECT * FROM {version}")
        return table.spark.table(version)

    def stage_query(self, table: Table, query: str) -> None:
        """Stage a query over existing Parquet tables as the next content of a table."""
        self._staged[table] = query

    def publish(self) -> None:
        """Publish all staged tables atomically. A newly created table is empty until the swap."""
        ((spark, database),) = {(table.spark, table.database) for table in self._staged}
        current_queries = {
            table: (
                get_view_query(spark, str(table))
                if table.exists()
                else f"{query} WHERE false"
            )
            for table, query in self._staged.items()
        }
        switch_view = new_switch_view_name(database)
        spark.sql(
            f"CREATE VIEW {switch_view} AS {_combine_as_structs(current_queries)}"
        )
        for table in current_queries:
            table.point_at(
                f"SELECT {table.name}.* FROM {switch_view} WHERE _table = '{table.name}'",
                any_columns=True,
            )

        spark.sql(f"ALTER VIEW {switch_view} AS {_combine_as_structs(self._staged)}")

        for table, query in self._staged.items():
            table.point_at(query)
        drop_unused_switch_views(spark, database)
        for table in self._staged:
            table.retire_versions()


def read_consistent_snapshot(*tables: Table) -> list[DataFrame]:
    """Read the tables as of a single point in time, even if a release is published during or after the reads."""
    while True:
        versions_before = [table.stored_in() for table in tables]
        dfs = [table.read() for table in tables]
        if versions_before == [table.stored_in() for table in tables]:
            return dfs


def _combine_as_structs(queries: Mapping[Table, str]) -> str:
    """Union the queries, with one struct column per table. Reading one table prunes the others from the plan."""

    def build_select(table: Table) -> str:
        columns = ", ".join(
            f"{'struct(*)' if other == table else 'NULL'} AS {other.name}"
            for other in queries
        )
        return f"SELECT '{table.name}' AS _table, {columns} FROM ({queries[table]})"

    return " UNION ALL ".join(map(build_select, queries))
