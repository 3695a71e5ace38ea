"""Tests for building hierarchy paths and finding descendants."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rootward.errors import LoopError
from rootward.operators.traversal import as_nodes, build_paths, descendants
from rootward.scale.scratch import checkpoint
from tests.building import make_df, links
from tests.comparing import collect_row_counts
from tests.graphs import enumerate_paths, generate_random_links


def test_paths_match_brute_force_on_random_graphs(spark, either_strategy):
    edges = generate_random_links(seed=1, graphs=200, loops=False)
    assert collect_row_counts(build_paths(links(spark, edges, "int"))) == Counter(
        (path[-1], path) for path in enumerate_paths(edges)
    )


def test_paths_match_spark_recursive_cte(spark):
    nodes_df = links(
        spark, generate_random_links(seed=2, graphs=50, loops=False, size=5), "int"
    )
    query = """
        WITH RECURSIVE paths (id, hierarchy) AS (
            SELECT id, array(id) FROM {nodes} WHERE parentid IS NULL
            UNION ALL
            SELECT child.id, hierarchy || array(child.id) FROM paths JOIN {nodes} child ON child.parentid = paths.id
        )
        SELECT * FROM paths
    """
    assert collect_row_counts(build_paths(nodes_df)) == collect_row_counts(
        spark.sql(query, nodes=nodes_df)
    )


def test_preserves_id_type_and_extra_columns(spark):
    employees_df = make_df(
        spark,
        [(1, None, "Ada", 9.5), (2, 1, None, 7.0)],
        "person long, boss int, name string, pay double",
    )
    paths_df = build_paths(
        as_nodes(employees_df, "person", "boss"), trails={"names": "name"}
    )
    assert dict(paths_df.dtypes)["hierarchy"] == "array<bigint>"
    assert set(collect_row_counts(paths_df)) == {
        (1, "Ada", 9.5, (1,), ("Ada",)),
        (2, None, 7.0, (1, 2), ("Ada", None)),
    }


def test_paths_start_at_anchor_nodes(spark):
    nodes_df = links(spark, [("a", None), ("b", "a"), ("c", "b"), ("x", "gone")])
    paths_df = build_paths(nodes_df, ["b", "c", "x", "unknown"]).select("hierarchy")
    assert sorted(path for (path,) in collect_row_counts(paths_df).elements()) == [
        ("b",),
        ("b", "c"),
        ("c",),
        ("x",),
    ]
    with pytest.raises(TypeError):
        build_paths(nodes_df, "b")


def test_descendants_supports_orphan_nodes_and_keeps_null_ids(spark):
    nodes_df = links(
        spark, [("x", "gone"), ("y", "x"), ("y", "x"), (None, "y"), ("root", None)]
    )
    assert collect_row_counts(descendants(nodes_df, "x")) == {
        ("x",): 1,
        ("y",): 2,
        (None,): 2,
    }


def test_reachable_cycle_raises_error_with_path(spark, either_strategy):
    nodes_df = links(spark, [("a", None), ("b", "a"), ("c", "b"), ("b", "c")])
    with pytest.raises(LoopError, match="a > b > c > b"):
        build_paths(nodes_df)


def test_duplicated_self_loop_fails_before_row_explosion(spark):
    with pytest.raises(LoopError, match="a > a$"):
        descendants(links(spark, [("a", "a")] * 50), "a")


@pytest.mark.parametrize("length", [11, 12, 13, 130])
def test_deep_paths_are_not_truncated(spark, length):
    paths_df = build_paths(
        links(spark, [(n, n - 1 if n else None) for n in range(length)], "int")
    )
    assert collect_row_counts(paths_df) == {
        (n, tuple(range(n + 1))): 1 for n in range(length)
    }


def test_large_tree_with_skewed_parent_key(spark, no_broadcast):
    node_id = F.col("id")
    parent_id = (
        F.when(node_id == 0, None)
        .when((node_id > 1) & (node_id % 3 == 0), 1)
        .otherwise(F.floor((node_id - 1) / 200))
    )
    nodes_df = checkpoint(spark.range(1_100_000).withColumn("parentid", parent_id))
    has_expected_parent_and_root = (
        F.try_element_at("hierarchy", F.lit(-2)).eqNullSafe(parent_id)
    ) & (F.col("hierarchy")[0] == 0)
    summary_df = build_paths(nodes_df).agg(
        F.count("*"), F.sum("id"), F.bool_and(has_expected_parent_and_root)
    )
    assert tuple(summary_df.first()) == (1_100_000, sum(range(1_100_000)), True)


def test_duplicate_parent_rows_each_join_to_all_children(spark, no_broadcast):
    nodes_df = links(
        spark, [("a", None), ("c", "b"), ("d", "b")] + [("b", "a")] * 9_000
    )
    assert collect_row_counts(build_paths(nodes_df).select("id")) == {
        ("a",): 1,
        ("b",): 9_000,
        ("c",): 9_000,
        ("d",): 9_000,
    }
