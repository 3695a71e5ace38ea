"""Tests against hand-computed results for a ragged hierarchy of 26 cost centers with one posting each."""

import pytest
from pyspark.sql import functions as F

import rootward as rw
from tests.building import make_df
from tests.comparing import collect_row_counts, get_physical_plan

# Maps each group ID to (parent ID, amount posted directly to the group, leaf amounts).
GROUPS = {
    "firm": (None, 10, []),
    "sites": ("firm", 100, []),
    "north": ("sites", 1_000, [10_000] * 3),
    "south": ("sites", 1_000, [10_000] * 3),
    "office": ("firm", 100, [1_000] * 6),
    "board": ("firm", 100, [1_000]),
    "works": ("firm", 100, []),
    "plant": ("works", 1_000, [10_000] * 3 + [1_000] * 2),
}
ROWS = [
    (group, parent, direct_amount)
    for group, (parent, direct_amount, _) in GROUPS.items()
] + [
    (f"{group}{n}", group, amount)
    for group, (_, _, leaf_amounts) in GROUPS.items()
    for n, amount in enumerate(leaf_amounts, 1)
]
NAMES = {"north1": "Heating", "board": "Directors", "board1": "Directors"}
TOTAL_MEASURES = {"total": "amount"}


@pytest.fixture(scope="module")
def nodes(spark):
    rows = [(node, NAMES.get(node, node.title()), parent) for node, parent, _ in ROWS]
    return make_df(spark, rows, "id string, name string, parentid string")


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        (posting_id, amount, node) for posting_id, (node, _, amount) in enumerate(ROWS)
    ]
    return make_df(spark, rows, "id int, amount decimal(38,0), costcenterid string")


@pytest.fixture(scope="module")
def paths(nodes):
    return rw.build_paths(nodes)


def test_paths_run_from_root_to_node_inclusive(paths):
    paths_by_id = {row.id: row.hierarchy for row in paths.collect()}
    assert paths.columns == ["id", "name", "hierarchy"]
    assert paths_by_id["firm"] == ["firm"]
    assert paths_by_id["north"] == ["firm", "sites", "north"]
    assert [
        sum(len(path) == depth for path in paths_by_id.values())
        for depth in (1, 2, 3, 4)
    ] == [1, 4, 10, 11]
    assert rw.max_depth(paths).first().max_depth == 4


def test_find_nodes_returns_all_matches_for_duplicate_name(paths):
    assert {row.id for row in rw.find_nodes(paths, "Directors").collect()} == {
        "board",
        "board1",
    }


def test_ancestors_include_self(paths):
    ancestors_df = rw.ancestors(paths, F.col("name") == "Heating").select(
        "level", "ancestor_id", "distance"
    )
    assert sorted(collect_row_counts(ancestors_df)) == [
        (1, "firm", 3),
        (2, "sites", 2),
        (3, "north", 1),
        (4, "north1", 0),
    ]
    assert rw.closure(paths).count() == 83


def test_recursive_traversal_and_materialized_paths_return_same_subtree(nodes, paths):
    inclusive_rows = collect_row_counts(rw.subtree(paths, "sites").drop("hierarchy"))
    assert inclusive_rows == collect_row_counts(rw.descendants(nodes, "sites"))
    assert inclusive_rows.total() == 9
    assert inclusive_rows - collect_row_counts(
        rw.subtree(paths, "sites", include_self=False).drop("hierarchy")
    ) == {("sites", "Sites"): 1}


def test_exclusive_and_inclusive_totals_differ_by_direct_posting(
    paths, facts, either_strategy
):
    descendant_facts_df = rw.facts_under(paths, facts, "sites")
    assert (descendant_facts_df.columns, descendant_facts_df.count()) == (
        facts.columns,
        8,
    )
    assert collect_row_counts(
        rw.total_under(paths, facts, "sites", TOTAL_MEASURES)
    ) == {(62_000,): 1}
    assert collect_row_counts(
        rw.rollup(paths, facts, TOTAL_MEASURES, only="sites")
    ) == {("sites", 62_100): 1}


@pytest.mark.parametrize(
    ("node", "inclusive"), [("north1", {("north1", 10_000): 1}), ("nowhere", {})]
)
def test_empty_sum_is_null_and_empty_group_is_omitted(paths, facts, node, inclusive):
    assert collect_row_counts(rw.total_under(paths, facts, node, TOTAL_MEASURES)) == {
        (None,): 1
    }
    assert (
        collect_row_counts(rw.rollup(paths, facts, TOTAL_MEASURES, only=node))
        == inclusive
    )


def test_rollup_and_drilldown_totals_match(paths, facts):
    totals = dict(rw.rollup(paths, facts, TOTAL_MEASURES).collect())
    assert [totals[group] for group in GROUPS] == [
        102_410,
        62_100,
        31_000,
        31_000,
        6_100,
        1_100,
        33_100,
        33_000,
    ]
    assert (
        dict(
            rw.drilldown(rw.to_levels(paths), facts, TOTAL_MEASURES)
            .select("id", "total")
            .collect()
        )
        == totals
    )


def test_levels_are_null_padded_and_round_trip_to_paths(paths):
    levels_df = rw.to_levels(paths)
    assert levels_df.columns == ["id", "level1", "level2", "level3", "level4"]
    assert {
        ("firm", "firm", None, None, None),
        ("plant5", "firm", "works", "plant", "plant5"),
    } <= set(collect_row_counts(levels_df))
    assert collect_row_counts(
        rw.from_levels(rw.to_levels(paths, 12))
    ) == collect_row_counts(paths.drop("name"))


def test_too_few_level_columns_raise_instead_of_truncating_paths(paths):
    with pytest.raises(Exception, match="more than 3 levels"):
        rw.to_levels(paths, 3).select("level1").collect()


def test_single_subtree_queries_do_not_explode_paths(paths, facts):
    result_dfs = [
        rw.subtree(paths, "sites", include_self=False),
        rw.facts_under(paths, facts, "sites"),
        rw.total_under(paths, facts, "sites", TOTAL_MEASURES),
        rw.rollup(paths, facts, TOTAL_MEASURES, only="sites"),
    ]
    assert not any("Generate" in get_physical_plan(df) for df in result_dfs)


def test_name_filter_is_pushed_down_and_to_levels_avoids_shuffle(paths):
    assert "EqualTo(name,Heating)" in get_physical_plan(rw.find_nodes(paths, "Heating"))
    assert "Exchange" not in get_physical_plan(rw.to_levels(paths))
