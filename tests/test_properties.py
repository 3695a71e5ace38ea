"""Property tests that check invariants between operators on randomly generated hierarchies."""

import random
from collections import Counter

import pytest

import rootward as rw
from rootward.operators.tree import build_nested_sets, profile_nodes
from tests.building import make_df, links
from tests.comparing import collect_row_counts
from tests.graphs import enumerate_paths, generate_random_links

ROWS = generate_random_links(seed=11, graphs=60, loops=False, size=12)
PATHS = enumerate_paths(ROWS)
FACTS = [
    (node, i % 97 - 20)
    for i, (node, _) in enumerate(random.Random(11).choices(ROWS, k=900))
]
TOTAL_MEASURES = {"total": "amount"}


@pytest.fixture(scope="module")
def nodes(spark):
    return links(spark, ROWS, "int")


@pytest.fixture(scope="module")
def paths(nodes):
    return rw.build_paths(nodes)


@pytest.fixture(scope="module")
def facts(spark):
    return make_df(spark, [*FACTS, (None, 5), (-7, 5)], "node long, amount long")


def test_closure_row_count_equals_total_path_length(paths):
    assert rw.closure(paths).count() == sum(map(len, PATHS))


def test_rollup_counts_each_fact_once_per_path_and_ancestor(
    paths, facts, either_strategy
):
    expected = Counter()
    for node, amount in FACTS:
        for ancestor in (
            ancestor for path in PATHS if path[-1] == node for ancestor in path
        ):
            expected[ancestor] += amount
    assert dict(rw.rollup(paths, facts, TOTAL_MEASURES, key="node").collect()) == dict(
        expected
    )


def test_drilldown_sums_to_rollup(paths, facts):
    drilldown_df = rw.drilldown(rw.to_levels(paths), facts, TOTAL_MEASURES, key="node")
    assert collect_row_counts(
        drilldown_df.groupBy("id").sum("total")
    ) == collect_row_counts(rw.rollup(paths, facts, TOTAL_MEASURES, key="node"))


def test_single_node_total_matches_full_rollup(paths, facts):
    node, _ = Counter(ancestor for path in PATHS for ancestor in path[1:]).most_common(
        1
    )[0]
    node_row = rw.rollup(paths, facts, TOTAL_MEASURES, key="node", only=node).first()
    assert node_row in rw.rollup(paths, facts, TOTAL_MEASURES, key="node").collect()
    assert (
        node_row.total
        == rw.total_under(
            paths, facts, node, TOTAL_MEASURES, include_self=True, key="node"
        )
        .first()
        .total
    )
    assert node_row.total == sum(
        row.amount for row in rw.facts_under(paths, facts, node, True, "node").collect()
    )


def test_nested_set_intervals_contain_exactly_the_descendants(nodes):
    tree_df = rw.build_tree(nodes)
    intervals = {row.id: row for row in build_nested_sets(tree_df).collect()}
    bounds = sorted(bound for row in intervals.values() for bound in (row.lft, row.rgt))
    assert bounds == list(range(1, 2 * len(intervals) + 1))
    for node, path in tree_df.collect():
        assert {
            row.id
            for row in intervals.values()
            if row.lft < intervals[node].lft < row.rgt
        } == set(path[:-1])
    for profile in profile_nodes(tree_df).collect():
        assert (
            intervals[profile.id].rgt - intervals[profile.id].lft
            == 2 * profile.descendants + 1
        )
