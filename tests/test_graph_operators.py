"""Test graph traversal, topological propagation, ancestor resolution and cycle detection against brute force."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rootward.analytics.quality import find_unreachable_nodes
from rootward.operators.climb import climb
from rootward.operators.dominators import dominator_tree
from rootward.operators.loops import loop_members, sum_over_reachable_nodes
from rootward.operators.walk import edge_col, spread, propagate_topologically
from tests.building import make_df, links
from tests.comparing import collect_row_counts
from tests.graphs import enumerate_paths, compute_ancestor_sets, generate_random_links


def test_spread_aggregates_path_counts(spark, either_strategy):
    edges = generate_random_links(seed=3, graphs=100, loops=False, size=6)
    edges_df = links(spark, edges, "int")
    roots_df = edges_df.where(F.col("parentid").isNull()).select(
        "id", F.lit(1).alias("routes")
    )
    path_counts_df = spread(
        roots_df,
        edges_df,
        at="id",
        source="parentid",
        advance={"id": edge_col("id")},
        combine={"routes": F.sum},
    )
    assert dict(path_counts_df.collect()) == Counter(
        path[-1] for path in enumerate_paths(edges)
    )


def test_topological_propagation_resolves_exactly_nodes_without_upstream_cycles(
    spark, either_strategy
):
    edges = [
        edge
        for edge in generate_random_links(seed=4, graphs=150, loops=True, size=5)
        if edge[1] is not None
    ]
    ancestors = compute_ancestor_sets(edges)

    def get_max_depth(node):
        return max(
            (get_max_depth(parent) + 1 for child, parent in edges if child == node),
            default=0,
        )

    result_df = propagate_topologically(
        make_df(spark, [], "id int, level int"),
        links(spark, edges, "int"),
        at="id",
        source="parentid",
        target="id",
        send={"level": F.coalesce("level", F.lit(0)) + 1},
        combine={"level": F.max},
    )
    node_ids = {node for edge in edges for node in edge}
    expected = [
        (
            node,
            (
                None
                if any(ancestor in ancestors[ancestor] for ancestor in ancestors[node])
                else get_max_depth(node)
            ),
        )
        for node in node_ids
    ]
    assert Counter(
        (row.id, (row.level or 0) if row.settled else None)
        for row in result_df.collect()
    ) == Counter(expected)


def brute_force_ancestors(parents: dict) -> Counter:
    expected = Counter()
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])
        last_parent = parents[chain[-1]]
        if last_parent is None:
            expected[
                node, "rooted", len(chain) - 1, chain[-1], tuple(reversed(chain))
            ] += 1
        else:
            expected[
                node,
                "loop" if last_parent in parents else "missing_parent",
                None,
                None,
                None,
            ] += 1
    return expected


def test_climb_matches_brute_force(spark, either_strategy):
    parents = dict(generate_random_links(seed=5, graphs=300, loops=True, size=12))
    parents |= {n: n - 1 for n in range(50_001, 50_020)} | {50_000: None}
    result_df = climb(links(spark, parents.items(), "int"), trail=F.array("id"))
    assert collect_row_counts(result_df.drop("parentid")) == brute_force_ancestors(
        parents
    )


@pytest.mark.parametrize(
    ("length", "top"),
    [(7, -1), (8, -1), (8, None), (9, None), (64, -1), (65, None), (600, None)],
)
def test_climb_distinguishes_chains_from_cycles_at_any_length(spark, length, top):
    parents = {0: top} | {n: n - 1 for n in range(1, length)} | {1000: 1001, 1001: 1000}
    result_df = climb(links(spark, parents.items(), "int"), trail=F.array("id"))
    assert collect_row_counts(result_df.drop("parentid")) == brute_force_ancestors(
        parents
    )


def test_long_chain_does_not_inflate_paths_in_large_cycle(spark):
    chain = [(-n, -n + 1 if n > 1 else None) for n in range(1, 601)]
    cycle = [(n, (n + 1) % 20_000) for n in range(20_000)]
    result_df = climb(links(spark, chain + cycle, "long"), trail=F.array("id"))
    assert collect_row_counts(result_df.select("status")) == {
        ("rooted",): 600,
        ("loop",): 20_000,
    }
    assert (
        spark.read.parquet(*result_df.inputFiles())
        .agg(F.max(F.array_size("trail")))
        .first()[0]
        == 600
    )


def test_climb_raises_when_duplicate_ids_cause_join_fan_out(spark):
    edges = [(n, n - 1 if n else None) for n in range(20)] + [(50, 50), (50, 0)]
    with pytest.raises(ValueError, match="not unique"):
        climb(links(spark, edges, "int"))


def brute_force_cycles(edges: list[tuple]) -> Counter:
    ancestors = compute_ancestor_sets(edges)
    cycles = {
        node: [ancestor for ancestor in ancestors[node] if node in ancestors[ancestor]]
        for node in list(ancestors)
    }
    return Counter(
        (node, min(members), len(members))
        for node, members in cycles.items()
        if members
    )


def test_cycle_detection_matches_brute_force(spark, either_strategy):
    edges = generate_random_links(seed=6, graphs=80, loops=True, size=5)
    assert collect_row_counts(
        loop_members(links(spark, edges, "int"))
    ) == brute_force_cycles(edges)


def test_detects_long_cycle_and_excludes_tail(spark):
    cycle = [(n, (n + 1) % 400) for n in range(400)]
    tail = [(n, n - 1) for n in range(400, 408)]
    assert collect_row_counts(loop_members(links(spark, cycle + tail, "int"))) == {
        (n, 0, 400): 1 for n in range(400)
    }


def test_sum_over_reachable_nodes_matches_brute_force(spark):
    edges = generate_random_links(seed=7, graphs=60, loops=True, size=5)
    edges += [
        (node + 10**6, parent and parent + 10**6)
        for node, parent in generate_random_links(8, 100, loops=False, size=10)
    ]
    ancestors = compute_ancestor_sets(edges)
    rng = random.Random(7)
    node_values = {
        node: rng.randrange(-50, 1000) for node in ancestors if rng.random() < 0.8
    }
    totals = defaultdict(int)
    for node, value in node_values.items():
        for target in ancestors[node] | {node}:
            totals[target] += value
    totals_df = sum_over_reachable_nodes(
        links(spark, edges, "int"),
        make_df(spark, node_values.items(), "id int, value long"),
    )
    assert collect_row_counts(totals_df) == Counter(
        (node, total, node in ancestors[node]) for node, total in totals.items()
    )


def test_unreachable_nodes_exclude_cycles_reachable_from_root(spark):
    reachable_edges = [
        ("root", None),
        ("a", "root"),
        ("b", "a"),
        ("a", "b"),
        ("b", "gone"),
    ]
    unreachable_edges = [
        ("x", "y"),
        ("y", "x"),
        ("y", "q"),
        ("z", "y"),
        ("z", "p"),
        ("w", "p"),
    ]
    assert set(
        collect_row_counts(
            find_unreachable_nodes(links(spark, reachable_edges + unreachable_edges))
        )
    ) == {
        ("x", "loop", "q"),
        ("y", "loop", "q"),
        ("z", "loop", "p"),
        ("w", "missing_parent", "p"),
    }


def test_dominator_tree_matches_brute_force_node_removal(spark, no_broadcast):
    edges = generate_random_links(seed=8, graphs=60, loops=True, size=9)
    roots = {node for node, parent in edges if parent is None} | {
        edges[n][0] for n in range(0, len(edges), 9)
    }

    def get_reachable_without(removed_node):
        ancestors = compute_ancestor_sets(
            [edge for edge in edges if removed_node not in edge]
        )
        return ({node for node in ancestors if ancestors[node] & roots} | roots) - {
            removed_node
        }

    reachable = get_reachable_without("nothing")
    dominated_nodes = {
        node: reachable - get_reachable_without(node) for node in reachable
    }
    top_down_order = sorted(reachable, key=lambda node: -len(dominated_nodes[node]))
    tree_df = dominator_tree(
        links(spark, edges, "int"),
        make_df(spark, [(root,) for root in roots], "id int"),
    )
    assert dict(tree_df.collect()) == {
        node: [
            dominator
            for dominator in top_down_order
            if node in dominated_nodes[dominator]
        ]
        for node in reachable
    }
