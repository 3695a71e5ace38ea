"""Warehouse tables for one hierarchy: a staging layer for inputs and a final layer for results.

Each layer is a database in the session catalog. Readers access a table through a view backed by a managed
Parquet table (a version). Replacing the data writes a new version and then repoints the view, which is
atomic and moves no files. Old versions are retained for a grace period so that in-flight reads can
finish. Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import atexit
import json
import re
import time
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rootward.errors import ConfigurationError, WarehouseError
from rootward.scale.scratch import resolve_hadoop_path, create_scratch_dir
from rootward.scale.sizes import choose_partition_count, materialize_if_needed

STAGING, FINAL = "staging", "final"
BATCH_COLUMN = "batch_no"

# Session config key and default value for the retention period of replaced versions.
GRACE_SETTING = "spark.rootward.graceSeconds"
GRACE_SECONDS = 6 * 3600

_OWNER_COMMENT = "Layer managed by rootward"
_PROPERTY_PREFIX = "rootward."
_RETIRED_AT_KEY = "rootward_retired_at"
_MAX_BUCKETS = 100_000
_SWITCH_VIEW_PREFIX = "_switch__"

# Parquet sizes each row group's Bloom filter by its number of distinct values, from 2 KB up to 4 MB.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": "true",
    "parquet.bloom.filter.candidates.number#{}": "12",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(4 * 1024 * 1024),
}


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9]*(_[A-Za-z0-9]+)*", name):
        raise WarehouseError(
            f"{name!r} is not a plain name of letters, digits and single underscores."
        )
    return name.lower()


def _named(spark: SparkSession, database: str, pattern: str) -> set[str]:
    table_rows = spark.sql(f"SHOW TABLES IN {database} LIKE '{pattern}'").collect()
    return {f"{database}.{row.tableName}" for row in table_rows if not row.isTemporary}


def choose_bucket_count(df: DataFrame) -> int:
    """Return the number of buckets to use for a table of this size."""
    return min(choose_partition_count(df), _MAX_BUCKETS)


def get_view_query(spark: SparkSession, view: str) -> str:
    """Return the original SQL text of a view."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {view} AS JSON").collect()[0][0])[
        "view_text"
    ]


def new_switch_view_name(database: str) -> str:
    """Generate a name for a switch view, through which tables are read while a release replaces them atomically."""
    return f"{database}.{_SWITCH_VIEW_PREFIX}{uuid4().hex[:12]}"


def drop_unused_switch_views(spark: SparkSession, database: str) -> None:
    """Drop the switch views that no table in the database references."""
    if switch_views := _named(spark, database, f"{_SWITCH_VIEW_PREFIX}*"):
        for switch_view in switch_views - _extract_switch_names(
            " ".join(table.definition() for table in _list_tables(spark, database))
        ):
            spark.sql(f"DROP VIEW IF EXISTS {switch_view}")


def _extract_switch_names(query: str) -> set[str]:
    return set(re.findall(rf"\w+\.{_SWITCH_VIEW_PREFIX}[0-9a-f]+", query))


def _list_tables(spark: SparkSession, database: str) -> list[Table]:
    table_names = (
        _named(spark, database, "*") if spark.catalog.databaseExists(database) else ()
    )
    return [
        Table(spark, *name.split("."))
        for name in sorted(table_names)
        if "__" not in name
    ]


@dataclass(frozen=True)
class Table:
    """A handle to a table in a warehouse layer. The table may not exist yet.

    The ``searched`` columns get Bloom filters, so that point lookups skip row groups without the value.
    """

    spark: SparkSession
    database: str
    name: str
    searched: Sequence[str] = field(default=(), compare=False)

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows written by other sessions or streams."""
        self._require()
        self.spark.catalog.refreshTable(str(self))
        return self.spark.table(str(self))

    def create(self, schema: str, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table from a DDL schema. If the table already exists, its schema must match."""
        if not self.exists():
            self.publish(f"SELECT * FROM {self.create_version(schema, partition_by)}")
        elif (
            self.read().schema.simpleString()
            != StructType.fromDDL(schema).simpleString()
        ):
            raise WarehouseError(
                f"Table {self} exists with other columns than ({schema})."
            )

    def append(self, df: DataFrame) -> None:
        """Append rows. Columns are matched by name, and those missing from ``df`` are filled with nulls."""
        self._insert(df, overwrite=False)

    def truncate(self) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self._version()}")

    def drop(self) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self}")
        for version in _named(self.spark, self.database, f"{self.name}__*"):
            self.spark.sql(f"DROP TABLE IF EXISTS {version}")

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, str] | None = None,
        bucket_by: str | None = None,
    ) -> None:
        """Atomically replace the table's data and schema. ``df`` may be derived from the table itself.

        A failure at any point leaves either the old or the new version, each with its own ``notes``.
        With ``bucket_by``, later joins on that column can avoid shuffling this table.
        """
        self.publish(
            f"SELECT * FROM {self.write_version(df, partition_by, notes, bucket_by)}"
        )

    def create_version(self, schema: str, partition_by: Sequence[str] = ()) -> str:
        """Create an empty Parquet table to expose with :meth:`publish`, and return its name."""
        version = self._new_version()
        clauses = "USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
        clauses += (
            f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(f"CREATE TABLE {version} ({schema}) {clauses}")
        return version

    def write_version(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, str] | None = None,
        bucket_by: str | None = None,
        kind: str = "",
        buckets: int | None = None,
    ) -> str:
        """Write a Parquet table to expose with :meth:`publish`, and return its name.

        A ``kind`` marks an auxiliary table for the view. It is retired like any other, but :meth:`stored_in` omits it.
        Pass ``buckets`` if ``df`` already has that many partitions by ``bucket_by``, to write it without a shuffle.
        """
        version = self._new_version(kind)
        partitioning = [F.col(column) for column in partition_by]
        if bucket_by:
            if not buckets:
                df = materialize_if_needed(df)
                buckets = choose_bucket_count(df)
                df = df.hint("rebalance", buckets, bucket_by)
            partitioning.append(F.partitioning.bucket(buckets, bucket_by))
        writer = (
            df.writeTo(version)
            .using("parquet")
            .option("partitionOverwriteMode", "dynamic")
        )
        if partitioning:
            writer = writer.partitionedBy(*partitioning)
        for column in set(self.searched).intersection(df.columns):
            writer = writer.options(
                **{
                    key.format(column): value
                    for key, value in _BLOOM_FILTER_OPTIONS.items()
                }
            )
        for key, value in (notes or {}).items():
            writer = writer.tableProperty(_PROPERTY_PREFIX + key, value)
        writer.create()
        return version

    def publish(self, query: str) -> None:
        """Atomically point this table's view at ``query``, then retire the previous versions."""
        already_exists = self.exists()
        self.point_at(query)
        if already_exists:
            self.retire_versions()

    def point_at(self, query: str, any_columns: bool = False) -> None:
        """Like :meth:`publish`, but without retiring versions. ``any_columns`` enables schema evolution on the view."""
        schema_binding = "WITH SCHEMA EVOLUTION" if any_columns else ""
        if not self.exists():
            self.spark.sql(f"CREATE VIEW {self} {schema_binding} AS {query}")
            return
        if schema_binding:
            self.spark.sql(f"ALTER VIEW {self} {schema_binding}")
        self.spark.sql(f"ALTER VIEW {self} AS {query}")

    def retire_versions(self) -> None:
        """Mark unreferenced versions, including those from failed writes, as retired. Drop them after the grace period."""
        now = time.time()
        grace_seconds = float(self.spark.conf.get(GRACE_SETTING, str(GRACE_SECONDS)))
        table_names = _named(
            self.spark, self.database, f"{self.name}__*|{_SWITCH_VIEW_PREFIX}*"
        )
        # An interrupted release's switch view also serves other tables, and breaks if any version it reads is dropped.
        switch_views = _extract_switch_names(" ".join(table_names))
        active_queries = " ".join(
            get_view_query(self.spark, view) for view in (str(self), *switch_views)
        )
        for version in (
            name for name in table_names - switch_views if name not in active_queries
        ):
            retired_at = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {version}").collect()
            ).get(_RETIRED_AT_KEY)
            if now - float(retired_at or now) >= grace_seconds:
                self.spark.sql(f"DROP TABLE IF EXISTS {version}")
            elif not retired_at:
                self.spark.sql(
                    f"ALTER TABLE {version} SET TBLPROPERTIES ({_RETIRED_AT_KEY} = '{now}')"
                )

    def definition(self) -> str:
        """Return the view's SQL text, followed by that of any switch views it references."""
        self._require()
        queries = [get_view_query(self.spark, str(self))]
        for query in queries:
            queries.extend(
                get_view_query(self.spark, switch_view)
                for switch_view in _extract_switch_names(query)
            )
        return " ".join(queries)

    def stored_in(self) -> list[str]:
        """Return this table's backing Parquet tables, in the order the view references them.

        The names are parsed from the view's SQL text, since no other metadata is updated atomically with it.
        """
        return list(
            dict.fromkeys(
                re.findall(rf"\b{re.escape(str(self))}__[0-9a-f]+\b", self.definition())
            )
        )

    def partitions(self, version: str | None = None) -> list[dict[str, str]]:
        """Return the partition specs (column to value) of ``version``, or of the current version by default."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {version or self._version()}"
        ).collect()
        return [
            dict(part.split("=") for part in partition.split("/"))
            for (partition,) in partition_rows
        ]

    def batches(self, version: str | None = None) -> set[int]:
        """Return the distinct ``batch_no`` values in :meth:`partitions`."""
        return {int(partition[BATCH_COLUMN]) for partition in self.partitions(version)}

    def notes(self) -> dict[str, str]:
        """Return the table properties passed as ``notes`` to the :meth:`replace` that wrote the current version."""
        properties = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self._version()}").collect()
            if self.exists()
            else []
        )
        return {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in properties
            if key.startswith(_PROPERTY_PREFIX)
        }

    def replace_partitions(
        self, df: DataFrame, column: str, values: Collection[str]
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping those for which it has no rows."""
        observation = Observation()
        df = df.where(F.col(column).isin(list(values)))
        self._insert(
            df.observe(observation, F.collect_set(column).alias("values")),
            overwrite=True,
        )
        for value in set(values) - set(observation.get.get("values", ())):
            self._drop_partition({column: value})

    def write_batch(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the batch's ``batch_no`` partition with ``df``, so that retries are idempotent."""
        self._insert(df.withColumn(BATCH_COLUMN, F.lit(batch_id)), overwrite=True)

    def add_empty_batch(self, batch_id: int) -> None:
        """Add an empty ``batch_no`` partition. The table must have no other partition columns."""
        self.spark.sql(
            f"ALTER TABLE {self._version()} ADD IF NOT EXISTS PARTITION ({BATCH_COLUMN} = {batch_id:d})"
        )

    def drop_batch(self, batch_id: int) -> None:
        """Drop any partitions that :meth:`write_batch` wrote for this batch."""
        for partition in self.partitions():
            if int(partition[BATCH_COLUMN]) == batch_id:
                self._drop_partition(partition)

    def describe(self) -> DataFrame:
        """Profile the table, returning one row per column with its name, position, type, row count and null count."""
        df = self.read()
        column_stats = (
            F.struct(
                F.lit(self.name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(position).cast("long").alias("position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(df[column].isNull()).alias("null_count"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    def _require(self) -> None:
        if not self.exists():
            raise WarehouseError(f"Table {self} does not exist.")

    def _new_version(self, kind: str = "") -> str:
        return f"{self}__{kind}{uuid4().hex[:12]}"

    def _version(self) -> str:
        versions = self.stored_in()
        if len(versions) != 1:
            raise WarehouseError(
                f"Table {self} is merged from several. Write to it through the job that keeps it."
            )
        return versions[0]

    def _drop_partition(self, values: dict[str, str]) -> None:
        partition_spec = ", ".join(f"{column} = :{column}" for column in values)
        self.spark.sql(
            f"ALTER TABLE {self._version()} DROP IF EXISTS PARTITION ({partition_spec})",
            values,
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        """Insert into the current version. Overwrites are dynamic: only partitions present in ``df`` are replaced."""
        version = self._version()
        schema = self.spark.table(version).schema
        if unknown_columns := set(df.columns) - set(schema.names):
            raise WarehouseError(
                f"Table {self} has no column {', '.join(sorted(unknown_columns))}."
            )
        df.to(schema).write.insertInto(version, overwrite)


class Warehouse:
    """The two layers of a namespace: the databases ``<namespace>_staging`` and ``<namespace>_final``.

    Each layer gets its own new directory under ``location``, which defaults to Spark's warehouse directory.
    On a cluster, that default must be on shared storage rather than a local file system.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        self.spark = spark
        self.namespace = _normalize_identifier(namespace)
        self.location = (location or spark.conf.get("spark.sql.warehouse.dir")).rstrip(
            "/"
        )
        if (
            not location
            and self.location.startswith("file:")
            and not spark.sparkContext.master.startswith("local")
        ):
            raise ConfigurationError(
                "Give a location, or set spark.sql.warehouse.dir, that every executor can reach."
            )

    @classmethod
    def for_one_run(cls, spark: SparkSession) -> Warehouse:
        """Create a temporary warehouse with a unique namespace in the shared scratch directory. It is dropped on exit."""
        warehouse = cls(
            spark, f"rootward_{uuid4().hex[:16]}", create_scratch_dir(spark)
        ).create()
        atexit.register(lambda: spark.sparkContext._jsc and warehouse.drop())
        return warehouse

    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def table(self, layer: str, name: str, searched: Sequence[str] = ()) -> Table:
        return Table(
            self.spark, self.database(layer), _normalize_identifier(name), searched
        )

    def staging(self, name: str) -> Table:
        return self.table(STAGING, name)

    def final(self, name: str) -> Table:
        return self.table(FINAL, name)

    @property
    def nodes(self) -> Table:
        """The raw adjacency list."""
        return self.staging("costcenter_raw")

    @property
    def paths(self) -> Table:
        """The path table: ``id``, ``name`` and ``hierarchy``, one row per path."""
        return self.table(FINAL, "costcenter", searched=["name"])

    @property
    def levels(self) -> Table:
        """The flattened hierarchy: ``id`` and ``level1 .. levelN``, one row per path."""
        return self.final("bi_hi")

    @property
    def totals(self) -> Table:
        """The rollup published with the paths: ``ancestor_id``, ``postings`` and ``total_cents``."""
        return self.final("costcenter_totals")

    @property
    def costs(self) -> Table:
        """The cost postings."""
        return self.final("cost")

    def create(self) -> Warehouse:
        """Create any missing layers. Raise an error if a missing layer's directory already exists."""
        for database in map(self.database, (STAGING, FINAL)):
            if self.spark.catalog.databaseExists(database):
                continue
            database_dir = f"{self.location}/{database}.db"
            file_system, path = resolve_hadoop_path(self.spark, database_dir)
            if file_system.exists(path):
                raise WarehouseError(
                    f"{database_dir} exists, but the catalog has no database {database}."
                )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} COMMENT :comment LOCATION :folder",
                {
                    "comment": _OWNER_COMMENT,
                    "folder": file_system.makeQualified(path).toString(),
                },
            )
        return self

    def tables(self, layer: str) -> list[Table]:
        """List the tables in a layer."""
        return _list_tables(self.spark, self.database(layer))

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location. It is inside the final layer so that it shares the tables' lifecycle."""
        return f"{self.spark.catalog.getDatabase(self.database(FINAL)).locationUri}/_streams/{name}"

    def drop(self) -> None:
        """Drop both layers and their tables. Raise an error if either database was not created by :meth:`create`."""
        catalog = self.spark.catalog
        existing_databases = [
            name
            for name in map(self.database, (STAGING, FINAL))
            if catalog.databaseExists(name)
        ]
        for database in existing_databases:
            if catalog.getDatabase(database).description != _OWNER_COMMENT:
                raise WarehouseError(
                    f"Database {database} was not created by this library."
                )
        for database in existing_databases:
            self.spark.sql(f"DROP DATABASE {database} CASCADE")
