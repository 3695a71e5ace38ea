"""Tests for rebuilding and querying the warehouse using only SQL statements."""

import pytest

from rootward.jobs.hierarchy import materialize_levels
from rootward.sources.tables import COSTCENTERS_SCHEMA
from rootward.sources.warehouse import FINAL, Warehouse
from rootward.sql import load_script, using
from tests.building import make_df, postings
from tests.comparing import assert_rows_equal

SPECIAL_CHARS_ID = 'it\'s \\ "odd" :node %s'
NODES = [
    ("r", "Root", None),
    (SPECIAL_CHARS_ID, "Odd", "r"),
    ("b", "B", SPECIAL_CHARS_ID),
    ("b", "B", "r"),
    (None, "N", "r"),
    ("x", "X", "x"),
]


@pytest.fixture
def built(spark, warehouse):
    warehouse.nodes.replace(make_df(spark, NODES, COSTCENTERS_SCHEMA))
    warehouse.costs.replace(
        postings(
            spark,
            ("r", 1),
            (SPECIAL_CHARS_ID, 20),
            ("b", 300),
            ("b", None),
            ("x", 4000),
        )
    )
    with using(warehouse):
        spark.sql(load_script("define"))
        rebuild(warehouse)
        yield warehouse


def rebuild(warehouse: Warehouse):
    warehouse.spark.sql(load_script("store_paths"), {"nodes": str(warehouse.nodes)})
    warehouse.spark.sql(load_script("store_levels"), {"target": "Flat"})


def test_queries_accept_node_ids_with_special_characters(spark, built):
    expected_by_query = {
        "SELECT id FROM subtree(:node)": [(SPECIAL_CHARS_ID,), ("b",)],
        "SELECT id FROM subtree(:node, include_self => false)": [("b",)],
        "SELECT amount FROM facts_under(:node)": [(300,), (None,)],
        "SELECT * FROM total_under(:node)": [(300,)],
        "SELECT * FROM total_under(:node, true)": [(320,)],
        "SELECT * FROM total_under('b')": [(None,)],
        "SELECT * FROM rollup_all()": [("r", 621), (SPECIAL_CHARS_ID, 320), ("b", 600)],
        "SELECT id FROM find_nodes('B')": [("b",)] * 2,
        "SELECT ancestor_id, level FROM ancestors('Odd')": [
            ("r", 1),
            (SPECIAL_CHARS_ID, 2),
        ],
        "SELECT * FROM flat": materialize_levels(built).collect(),
    }
    for query, expected_rows in expected_by_query.items():
        assert_rows_equal(spark.sql(query, {"node": SPECIAL_CHARS_ID}), expected_rows)


def test_rebuild_replaces_schema_and_retains_one_previous_version(spark, built):
    for nodes, expected_levels in [
        (NODES[:2], [("r", "r", None), (SPECIAL_CHARS_ID, "r", SPECIAL_CHARS_ID)]),
        ([], []),
    ]:
        built.nodes.replace(make_df(spark, nodes, COSTCENTERS_SCHEMA))
        rebuild(built)
        assert_rows_equal(spark.sql("SELECT * FROM flat"), expected_levels)
    assert spark.table("flat").columns == ["id", "level1"]
    assert spark.sql("SHOW TABLES LIKE 'flat__*|costcenter__*'").count() == 4
    assert [table.name for table in built.tables(FINAL)] == [
        "cost",
        "costcenter",
        "flat",
    ]


def test_cycle_or_unsafe_identifier_leaves_tables_unchanged(spark, built):
    built.nodes.append(make_df(spark, [("r", "Root", "b")], COSTCENTERS_SCHEMA))
    with pytest.raises(Exception, match="runs in a loop at r > b > r"):
        rebuild(built)
    with pytest.raises(Exception, match="not a plain name"):
        spark.sql(load_script("store_levels"), {"target": "flat AS SELECT 1 --"})
    assert spark.table("costcenter").count() == spark.table("flat").count() == 4
