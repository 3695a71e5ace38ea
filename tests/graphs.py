"""Random graph generation and brute-force reference algorithms. A link is an ``(id, parentid)`` edge."""

from __future__ import annotations

import random
from collections import defaultdict


def generate_random_links(
    seed: int, graphs: int, loops: bool, size: int = 7
) -> list[tuple[int, int | None]]:
    """Generate many small disjoint graphs so that one Spark run covers them all. Rows may be duplicated."""
    rng = random.Random(seed)
    rows = []
    for graph_index in range(graphs):
        ids = rng.sample(
            range(100 * graph_index, 100 * graph_index + 100), rng.randint(1, size)
        )
        for index, node in enumerate(ids):
            candidate_parents = (ids if loops else ids[:index]) * 3 + [None, -1 - node]
            rows += [
                (node, rng.choice(candidate_parents))
                for _ in range(rng.choice([1, 1, 1, 2, 3]))
            ]
    return rows


def enumerate_paths(links: list[tuple]) -> list[tuple]:
    """Return every path that starts at a root (a row with a null parent)."""
    children = defaultdict(list)
    for node, parent in links:
        children[parent].append(node)
    paths = [(root,) for root in children[None]]
    for path in paths:
        paths.extend((*path, child) for child in children[path[-1]])
    return paths


def compute_ancestor_sets(links: list[tuple]) -> dict:
    """Map each id to all ids reachable through one or more parent links (the transitive closure)."""
    parents = defaultdict(set)
    for node, parent in links:
        parents[node] |= {parent} - {None}
    ancestors = {}
    for node in list(parents):
        visited, frontier = set(), parents[node]
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(parents[ancestor] for ancestor in frontier)) - visited
            )
        ancestors[node] = visited
    return defaultdict(set, ancestors)
