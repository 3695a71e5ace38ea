"""Tests for warehouse layers and table operations."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rootward.errors import ConfigurationError, WarehouseError
from rootward.sources.warehouse import FINAL, GRACE_SETTING, Table, Warehouse
from tests.building import make_df, settings
from tests.comparing import collect_row_counts
from tests.failing import stopping_before


def test_create_append_describe_truncate_drop(spark, warehouse):
    table = warehouse.final("levels")
    table.create("id string, level1 string, level2 string")
    table.append(make_df(spark, [("top", "a")], "level1 string, id string"))
    table.create("id string, level1 string, level2 string")
    assert collect_row_counts(table.read()) == {("a", "top", None): 1}
    assert ("levels", "level2", 3, "string", 1, 1) in collect_row_counts(
        table.describe()
    )
    table.truncate()
    assert table.read().isEmpty()
    table.drop()
    table.drop()
    assert not table.exists()
    with pytest.raises(WarehouseError, match="does not exist"):
        table.read()


def test_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.final("numbers")
    table.create("id bigint")
    with pytest.raises(WarehouseError, match="other columns"):
        table.create("id string")
    with pytest.raises(WarehouseError, match="no column extra"):
        table.append(spark.range(1).withColumn("extra", F.lit(1)))


def test_table_can_be_replaced_from_itself_with_new_schema(spark, warehouse):
    table = warehouse.final("numbers")
    table.replace(spark.range(3), notes={"it's": "first"})
    assert table.notes() == {"it's": "first"}
    table.replace(table.read().agg(F.sum("id").alias("total")))
    assert (table.read().collect(), table.read().columns, table.notes()) == (
        [(3,)],
        ["total"],
        {},
    )
    assert warehouse.tables(FINAL) == [table]


def test_failed_write_preserves_existing_table(spark, warehouse):
    table = warehouse.final("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(3).select(
                F.raise_error(F.lit("broken")).cast("long").alias("id")
            )
        )
    assert table.read().count() == 3


@pytest.mark.parametrize(
    ("step", "survivor"), [("publish", "old"), ("retire_versions", "new")]
)
def test_replace_is_atomic_when_interrupted(spark, warehouse, step, survivor):
    table = warehouse.final("versions")

    def replace_table(version):
        table.replace(
            make_df(spark, [(version, "p")], "version string, part string"),
            ["part"],
            {"version": version},
        )

    replace_table("old")
    with stopping_before(Table, step):
        replace_table("new")
    assert (collect_row_counts(table.read()), table.notes()) == (
        {(survivor, "p"): 1},
        {"version": survivor},
    )
    with settings(spark, {GRACE_SETTING: "0"}):
        replace_table("next")
    assert collect_row_counts(spark.sql(f"SELECT * FROM {table}")) == {("next", "p"): 1}
    assert sorted(
        entry.tableType for entry in spark.catalog.listTables(table.database)
    ) == ["MANAGED", "VIEW"]


def test_replaced_version_stays_readable_until_grace_period_expires(spark, warehouse):
    table = warehouse.final("numbers")
    table.replace(spark.range(3))
    snapshot_df = table.read()
    for row_count in (4, 5):
        table.replace(spark.range(row_count))
    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    with settings(spark, {GRACE_SETTING: "0.001"}):
        table.replace(spark.range(6))
    assert [
        entry.tableType for entry in spark.catalog.listTables(table.database)
    ].count("MANAGED") == 2


def test_rejects_default_local_warehouse_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/w"},
        sparkContext=SimpleNamespace(master="yarn"),
    )
    with pytest.raises(ConfigurationError, match="every executor"):
        Warehouse(cluster_session, "finance")
    assert (
        Warehouse(cluster_session, "finance", "hdfs:///finance").namespace == "finance"
    )


def test_replaces_only_specified_partitions(spark, warehouse):
    table = warehouse.final("parts")
    schema = "value int, part string"
    table.replace(make_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema), ["part"])
    table.replace_partitions(
        make_df(spark, [(4, "a"), (5, "c")], schema), "part", ["a", "b"]
    )
    assert collect_row_counts(table.read()) == {(4, "a"): 1, (3, "c"): 1}
    table.replace_partitions(make_df(spark, [], schema), "part", ["a"])
    assert collect_row_counts(table.read()) == {(3, "c"): 1}


@pytest.mark.parametrize("name", ["a; drop table b", "a.b", "", "a__retired"])
def test_rejects_invalid_table_names(spark, name):
    with pytest.raises(WarehouseError, match="plain name"):
        Warehouse(spark, "plain").final(name)


def test_create_rejects_existing_database_directory(spark, tmp_path):
    (tmp_path / "taken_staging.db").mkdir()
    with pytest.raises(WarehouseError, match="exists"):
        Warehouse(spark, "taken", str(tmp_path)).create()


def test_drop_rejects_externally_created_database(spark):
    spark.sql("CREATE DATABASE foreign_final")
    with pytest.raises(WarehouseError, match="not created by"):
        Warehouse(spark, "foreign").drop()
    assert spark.catalog.databaseExists("foreign_final")
