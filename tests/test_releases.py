"""Tests that multi-table releases stay atomic under failures and concurrent reads."""

import pytest
from pyspark.sql import SparkSession

from rootward.cli import main
from rootward.errors import ReleaseAuditError
from rootward.jobs import hierarchy
from rootward.sources.releases import Release, read_consistent_snapshot
from rootward.sources.tables import COSTCENTERS_SCHEMA
from rootward.sources.warehouse import GRACE_SETTING, Table
from tests.building import make_df, postings, settings
from tests.comparing import get_physical_plan
from tests.failing import stopping_after


@pytest.fixture
def tables(spark, warehouse):
    with settings(spark, {GRACE_SETTING: "0"}):
        yield [warehouse.final("left_half"), warehouse.final("right_half")]


def stage_release(tables, version):
    """Stage a release in which each table has one row of `version` columns, all set to `version`."""
    release = Release()
    for table in tables:
        release.stage(
            table,
            table.spark.sql(
                f"SELECT {', '.join(f'{version} AS c{n}' for n in range(version))}"
            ),
        )
    return release


def read_tables_via_sql(run_sql, tables):
    """Return the first row of each table as read through SQL, using an empty tuple for an empty table."""
    return tuple(
        tuple(run_sql(f"SELECT * FROM {table}").first() or ()) for table in tables
    )


def test_readers_see_consistent_release_after_each_ddl_statement(
    spark, tables, monkeypatch
):
    stage_release(tables, 1).publish()
    second_release = stage_release(tables, 2)
    original_sql = spark.sql
    snapshots = []

    def run_then_read(session, statement, *args):
        result = original_sql(statement, *args)
        if statement.startswith(("CREATE", "ALTER", "DROP")):
            snapshots.append(read_tables_via_sql(original_sql, tables))
        return result

    monkeypatch.setattr(SparkSession, "sql", run_then_read)
    second_release.publish()
    monkeypatch.undo()
    assert set(snapshots) == {((1,), (1,)), ((2, 2), (2, 2))} and snapshots == sorted(
        snapshots
    )


def test_consecutive_interrupted_releases_are_eventually_cleaned_up(spark, tables):
    with stopping_after(Table, "point_at", 2):
        stage_release(tables, 4).publish()
    assert read_tables_via_sql(spark.sql, tables) == ((), ())
    with stopping_after(Table, "point_at", 3):
        stage_release(tables, 3).publish()
    assert get_physical_plan(tables[1].read()).count(") Scan") == 1
    with stopping_after(Table, "point_at"):
        stage_release(tables, 1).publish()
    assert read_tables_via_sql(spark.sql, tables) == ((3, 3, 3),) * 2
    stage_release(tables, 2).publish()
    assert read_tables_via_sql(spark.sql, tables) == ((2, 2),) * 2
    assert (
        len(
            spark.sql(f"SHOW TABLES IN {tables[0].database}")
            .where("NOT isTemporary")
            .collect()
        )
        == 4
    )


def test_tables_can_be_written_independently_after_interrupted_release(spark, tables):
    with stopping_after(Table, "point_at", 3):
        stage_release(tables, 1).publish()
    tables[1].append(spark.sql("SELECT 1 AS c0"))
    stage_release(tables[:1], 2).publish()
    assert (
        read_tables_via_sql(spark.sql, tables) == ((2, 2), (1,))
        and tables[1].read().count() == 2
    )


def test_snapshot_stays_consistent_when_release_is_published_between_reads(
    spark, tables, monkeypatch
):
    stage_release(tables, 1).publish()
    pending_releases = [stage_release(tables, 2)]
    original_read = Table.read

    def read_then_publish(table):
        df = original_read(table)
        if pending_releases:
            pending_releases.pop().publish()
        return df

    monkeypatch.setattr(Table, "read", read_then_publish)
    assert [df.first() for df in read_consistent_snapshot(*tables)] == [(2, 2), (2, 2)]


def test_failed_audit_blocks_release_and_rebuild_keeps_totals_in_sync(spark, warehouse):
    def get_published_state():
        paths_df, levels_df, totals_df = read_consistent_snapshot(
            warehouse.paths, warehouse.levels, warehouse.totals
        )
        return paths_df.count(), len(levels_df.columns), sorted(totals_df.collect())

    def audit(table, df):
        if table == warehouse.totals and df.count() > 1:
            raise ReleaseAuditError("Too many totals.")

    warehouse.costs.replace(postings(spark, ("r", 1), ("a", 2)))
    warehouse.nodes.replace(make_df(spark, [("r", None, None)], COSTCENTERS_SCHEMA))
    assert main(["release", warehouse.namespace]) == 0
    warehouse.nodes.append(make_df(spark, [("a", None, "r")], COSTCENTERS_SCHEMA))
    with pytest.raises(ReleaseAuditError):
        hierarchy.publish_release(
            warehouse, warehouse.nodes.read(), warehouse.costs.read(), audit=audit
        )
    assert get_published_state() == (1, 2, [("r", 1, 100)])
    hierarchy.rebuild(warehouse)
    assert get_published_state() == (2, 3, [("a", 1, 200), ("r", 2, 300)])
