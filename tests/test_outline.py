"""Tests for outline (preorder) numbering against brute force, and for data skipping on the stored tables."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from rootward.cli import main
from rootward.jobs.outline import StoredOutline
from rootward.operators import outline as outline_module
from rootward.operators.outline import outline, rollup_by_ranges
from rootward.operators.paths import find_nodes
from rootward.scale import ranking
from rootward.scale.scratch import checkpoint
from rootward.sources.tables import COSTS_SCHEMA
from rootward.sources.warehouse import Warehouse
from rootward.sql import load_script, using
from tests.brute_force.tables import group_by_key
from tests.building import make_df, make_posting, settings
from tests.comparing import assert_rows_equal, collect_row_counts, get_physical_plan
from tests.graphs import enumerate_paths, generate_random_links
from tests.measuring import QueryRun

# Forty groups of fifty leaves, plus a duplicated leaf and a group that is a child of both the first and last groups.
LINKS = [
    ("r", None),
    *((f"g{group:02}", "r") for group in range(40)),
    *((f"leaf{leaf}", f"g{leaf % 40:02}") for leaf in range(2000)),
    *[
        ("twin", "g07"),
        ("twin", "g07"),
        ("shared", "g00"),
        ("shared", "g39"),
        ("below", "shared"),
        ("idle", "g20"),
    ],
]
PATHS = enumerate_paths(LINKS)
POSTINGS = [
    *(
        make_posting(node, number % 7 or None, number=str(number))
        for number, (node, _) in enumerate(LINKS[:-1] * 5)
    ),
    *(make_posting("g30", 1, number=f"hot{number}") for number in range(5000)),
    make_posting(None, 1),
]


def make_paths_df(spark, paths, id_type):
    return make_df(
        spark,
        [(path[-1], list(path)) for path in paths],
        f"id {id_type}, hierarchy array<{id_type}>",
    )


@pytest.fixture(scope="module")
def outlined(spark):
    warehouse = Warehouse.for_one_run(spark)
    warehouse.paths.replace(make_paths_df(spark, PATHS, "string"))
    warehouse.costs.replace(make_df(spark, POSTINGS, COSTS_SCHEMA))
    assert (
        main(["outline", warehouse.namespace])
        == main(["postings", warehouse.namespace, "twin"])
        == 0
    )
    yield warehouse
    warehouse.drop()


@pytest.fixture(scope="module")
def stored(outlined):
    return StoredOutline(outlined)


@pytest.fixture(scope="module")
def ask_in_sql(spark, outlined):
    def run_query(query_name, node, include_self):
        with using(outlined):
            return spark.sql(
                f"SELECT * FROM outline_{query_name}(:node, :own)",
                {"node": node, "own": include_self},
            )

    with using(outlined):
        spark.sql(load_script("define_outline"))
    return run_query


@pytest.mark.parametrize("block_rows", [1, 7])
def test_ranges_and_rollups_match_brute_force_across_blocks(
    spark, no_broadcast, monkeypatch, block_rows
):
    monkeypatch.setattr(ranking, "BLOCK_ROWS", block_rows)
    paths = enumerate_paths(
        generate_random_links(seed=block_rows, graphs=80, loops=False)
    )
    rng = Random(0)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        outline_df = outline(make_paths_df(spark, paths, "int"))
    sorted_paths = sorted(set(paths))
    subtree_sizes = Counter(
        path[:level] for path in sorted_paths for level in range(1, len(path) + 1)
    )
    assert sorted(
        outline_df.select("position", "last_position", "hierarchy", "paths").collect()
    ) == [
        (position, position + subtree_sizes[path] - 1, list(path), paths.count(path))
        for position, path in enumerate(sorted_paths, 1)
    ]

    facts = [
        (rng.choice(paths)[-1], rng.choice([None, None, -5, 0, 5])) for _ in range(60)
    ]
    facts += [(None, 1), (-7, 1)]
    subtree_values = group_by_key(
        (ancestor, value)
        for node, value in facts
        for path in paths
        if path[-1] == node
        for ancestor in path
    )
    sums = {
        node: None if set(values) == {None} else sum(filter(None, values))
        for node, values in subtree_values.items()
    }
    measures = {"rows": F.lit(1), "position": "value"}
    rollup_df = rollup_by_ranges(
        outline_df, make_df(spark, facts, "node int, value int"), measures, key="node"
    )
    assert_rows_equal(
        rollup_df,
        [(node, len(values), sums[node]) for node, values in subtree_values.items()],
    )


def test_deep_tree_shuffles_few_rows_per_node(spark, monkeypatch):
    paths = [
        (*range(level), node) for level in range(1000) for node in (level, -1 - level)
    ]
    facts_df = make_df(
        spark, [(path[-1], 3) for path in paths], "costcenterid int, amount long"
    )
    shuffle_counts = []

    def checkpoint_spy(df):
        shuffle_counts.append(QueryRun(df.select(F.hash(*df.columns))).shuffled_rows())
        return checkpoint(df)

    for module in (outline_module, ranking):
        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    run = QueryRun(
        rollup_by_ranges(
            outline(checkpoint(make_paths_df(spark, paths, "int"))),
            facts_df,
            {"total": "amount"},
        )
    )
    assert dict(run.rows) == Counter(node for path in paths * 3 for node in path)
    assert (
        sum(shuffle_counts) + run.shuffled_rows()
        < 15 * len(paths)
        < sum(map(len, paths)) / 30
    )


def test_rejects_floating_point_measures(spark):
    with pytest.raises(TypeError, match="double"):
        rollup_by_ranges(
            spark.range(0),
            make_df(spark, [], "costcenterid int, share double"),
            {"total": "share"},
        )


@pytest.mark.parametrize(
    ("node", "include_self"),
    [
        ("r", False),
        ("g07", True),
        ("g30", False),
        ("shared", True),
        ("shared", False),
        ("idle", True),
        ("it's", True),
    ],
)
def test_stored_outline_queries_match_brute_force(
    stored, ask_in_sql, node, include_self
):
    paths = [path for path in PATHS if node in (path if include_self else path[:-1])]
    path_counts = Counter(path[-1] for path in paths)
    expected_postings = [row for row in POSTINGS for _ in range(path_counts[row[3]])]
    amounts = [row[2] * 100 for row in expected_postings if row[2] is not None]
    assert sorted(stored.subtree(node, include_self).collect()) == sorted(
        (path[-1], list(path)) for path in paths
    )
    assert_rows_equal(stored.facts_under(node, include_self), expected_postings)
    assert stored.total_under(node, include_self).collect() == [
        (len(expected_postings), sum(amounts) if amounts else None)
    ]
    for query_name in ("subtree", "facts_under", "total_under"):
        assert collect_row_counts(
            ask_in_sql(query_name, node, include_self)
        ) == collect_row_counts(getattr(stored, query_name)(node, include_self))


@pytest.mark.parametrize("node", ["g07", "shared"])
def test_small_subtree_query_prunes_most_files(stored, node):
    queries = {
        "outline_paths": stored.subtree(node),
        "outline_costs": stored.facts_under(node, include_self=True),
    }
    assert len(stored.paths.inputFiles()) == len(stored.entries.inputFiles()) == 16
    for table, query_df in queries.items():
        plan = get_physical_plan(query_df)
        assert "GreaterThanOrEqual(position," in plan and (
            "dynamicpruning" in plan
        ) == (node == "shared")
        assert 1 <= QueryRun(query_df).files_read(table) <= 2


@pytest.mark.parametrize(
    ("node", "include_self"), [("g07", True), ("shared", True), ("g30", False)]
)
def test_sql_queries_prune_most_files(ask_in_sql, node, include_self):
    subtree_run, facts_run = (
        QueryRun(ask_in_sql(query_name, node, include_self))
        for query_name in ("subtree", "facts_under")
    )
    assert 1 <= subtree_run.files_read("outline_paths") <= 2
    assert (
        1 <= facts_run.files_read("outline_paths") <= 2
        and 1 <= facts_run.files_read("outline_costs") <= 2
    )


def test_hot_cost_center_is_split_across_balanced_partitions(stored):
    partition_sizes = [
        size for _, size in stored.entries.groupBy("section").count().collect()
    ]
    assert max(partition_sizes) < 1.2 * sum(partition_sizes) / 16
    assert QueryRun(stored.facts_under("g30")).rows_read("outline_costs") < 2000


def test_name_lookup_skips_row_groups_using_bloom_filter(spark, warehouse):
    nodes_df = spark.range(80_000, numPartitions=8).select(
        "id", F.md5(F.col("id").cast("string")).alias("name")
    )
    warehouse.paths.replace(nodes_df.withColumn("hierarchy", F.array("id")))
    name = nodes_df.where("id = 12345").first().name

    def count_scanned_rows():
        run = QueryRun(find_nodes(warehouse.paths.read(), name))
        assert run.rows == [(12345, name, [12345])]
        return run.rows_read("costcenter")

    assert count_scanned_rows() == 10_000
    with settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert count_scanned_rows() == 80_000
