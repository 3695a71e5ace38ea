"""Brute-force reference implementations of the data quality checks and repairs."""

from collections import Counter

from tests.brute_force.tables import (
    group_rows_by_subtree,
    group_by_key,
    deduplicate_nodes,
    build_root_paths,
    total,
    get_ancestor_chain,
)


def validate_hierarchy(tables):
    rows_by_id = group_by_key((row.id, row) for row in tables.costcenter_raw)
    for node, rows in rows_by_id.items():
        parents = {row.parentid for row in rows}
        issues = {
            "repeated_row": len(set(rows)) < len(rows),
            "several_parents": len(parents) > 1,
            "several_names": len({row.name for row in rows}) > 1,
            "missing_parent": parents - {None, *rows_by_id},
            "own_parent": node in parents,
        }
        for issue in ["null_id"] if node is None else filter(issues.get, issues):
            yield node, issue, len(rows)


def reconcile_costs(tables):
    known_nodes = deduplicate_nodes(tables.costcenter_raw)

    def count_paths(row):
        return len(tables.paths.get(row.costcenterid, ()))

    def get_status(row):
        if row.costcenterid not in known_nodes:
            return "no_costcenter" if row.costcenterid is None else "unknown"
        return ("unreachable", "one_path", "several_paths")[min(count_paths(row), 2)]

    groups = group_by_key(
        ((row.date and row.date.replace(day=1), get_status(row)), row)
        for row in tables.costs_raw
    )
    for key, rows in groups.items():
        yield *key, len(rows), total(rows) or 0, sum(
            (row.amount or 0) * count_paths(row) for row in rows
        )


def repeated_postings(tables):
    for posting_id, rows in group_by_key(
        (row.id, row) for row in tables.costs_raw if row.id is not None
    ).items():
        if len(rows) > 1:
            yield posting_id, len(rows), len(set(rows)), (total(rows) or 0) - (
                total(set(rows)) or 0
            )


def suggest_id_repairs(tables):
    known_nodes = deduplicate_nodes(tables.costcenter_raw)
    for column, rows in {
        "parentid": tables.costcenter_raw,
        "costcenterid": tables.costs_raw,
    }.items():
        for value, count in Counter(getattr(row, column) for row in rows).items():
            if value is not None and value not in known_nodes:
                candidates = _find_similar_ids(value, known_nodes)
                yield column, value, count, len(candidates), (
                    candidates[0] if len(candidates) == 1 else None
                )


def repair_hierarchy(tables):
    known_nodes = deduplicate_nodes(tables.costcenter_raw)
    parents = {node: parent for node, (_, parent) in known_nodes.items()}
    actions = dict.fromkeys(known_nodes, "kept")
    for node, parent in parents.items():
        if parent is not None and parent not in known_nodes:
            candidates = _find_similar_ids(parent, known_nodes)
            parents[node], actions[node] = (
                (candidates[0], "relinked")
                if len(candidates) == 1
                else ("UNASSIGNED", "orphan")
            )
    for node in sorted(known_nodes):
        if parents[get_ancestor_chain(node, parents)[-1]] == node:
            parents[node], actions[node] = "UNASSIGNED", "loop_cut"
    rows = [
        row._replace(costcenterid="UNASSIGNED") if row.costcenterid is None else row
        for row in tables.costs_raw
    ]
    parents = (
        {row.costcenterid: "UNASSIGNED" for row in rows}
        | parents
        | {"UNASSIGNED": None}
    )
    tree = build_root_paths(parents)
    subtree_rows = group_rows_by_subtree(tree, rows)
    for node, parent in parents.items():
        yield node, parent, actions.get(node, "added"), len(tree[node]), len(
            subtree_rows[node]
        ), total(subtree_rows[node])


def _find_similar_ids(value, known_nodes):
    def normalize_id(raw_id):
        return raw_id.strip(" ").lstrip("0").encode().upper()

    return [node for node in known_nodes if normalize_id(node) == normalize_id(value)]
