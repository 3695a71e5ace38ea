"""Reference implementations of the reorganisation reports."""

from collections import Counter
from datetime import date
from functools import cache
from itertools import groupby, pairwise

from tests.brute_force.tables import (
    group_rows_by_subtree,
    data_lines,
    group_by_key,
    deduplicate_nodes,
    total,
)


def hierarchy_diff(tables):
    parsed_files = [
        [line.split(",") for line in lines]
        for lines in data_lines(tables.costcenter_csv).values()
    ]
    valid_rows = [
        [field or None for field in row]
        for rows in parsed_files
        if all(len(row) == 3 for row in rows)
        for row in rows
    ]
    old_nodes = deduplicate_nodes(tables.costcenter_raw)
    new_nodes = deduplicate_nodes(valid_rows)
    for node in {*old_nodes, *new_nodes}:
        names, parents = zip(
            old_nodes.get(node, (None, None)), new_nodes.get(node, (None, None))
        )
        update_type = "_and_".join(
            label
            for label, (old, new) in {"moved": parents, "renamed": names}.items()
            if old != new
        )
        if change_type := (
            "added"
            if node not in old_nodes
            else "removed" if node not in new_nodes else update_type
        ):
            yield node, change_type, *names, *parents


def hierarchy_history(tables):
    states = {
        (node, date.min): row
        for node, row in deduplicate_nodes(tables.costcenter_raw).items()
    }
    for change in sorted(tables.costcenter_changes):
        states[change.id, change.effective_on] = (
            None if change.deleted else (change.name, change.parentid)
        )
    for node, effective_dates in group_by_key(sorted(states)).items():
        start_dates = [
            next(group)
            for _, group in groupby(
                effective_dates, lambda day, node=node: states[node, day]
            )
        ]
        for valid_from, valid_to in pairwise([*start_dates, None]):
            if states[node, valid_from]:
                yield node, (
                    None if valid_from == date.min else valid_from
                ), valid_to, *states[node, valid_from]


def paths_as_of(tables):
    as_of_date = date(2024, 12, 31)
    tree = tables.tree_on(as_of_date)
    for node, valid_from, valid_to, name, _ in hierarchy_history(tables):
        if node in tree and (valid_from or date.min) <= as_of_date < (
            valid_to or date.max
        ):
            yield node, name, "/".join(tree[node])


def rollup_as_posted(tables):
    tree_on = cache(tables.tree_on)
    dated_postings = [row for row in tables.costs_raw if row.date]
    postings_by_ancestor = group_by_key(
        (node, row)
        for row in dated_postings
        for node in tree_on(row.date).get(row.costcenterid, ())
    )
    return [
        (node, len(rows), total(rows)) for node, rows in postings_by_ancestor.items()
    ]


def reorg_cost_impact(tables):
    old_postings, new_postings = (
        group_rows_by_subtree(tables.tree_on(day), tables.costs_raw)
        for day in (date.min, date.max)
    )
    for node in {*old_postings, *new_postings}:
        old_total = total(old_postings[node]) or 0
        new_total = total(new_postings[node]) or 0
        if old_total != new_total:
            yield node, old_total, new_total, new_total - old_total


def carve_out_subtree(tables):
    def get_side(center_id):
        return "carved" if "G0020" in tables.tree.get(center_id, ()) else "kept"

    side_by_employee = {
        employee.employee_id: get_side(employee.costcenterid)
        for employee in tables.employees
    }
    managed_employees = [
        employee
        for employee in tables.employees
        if employee.manager_id in side_by_employee
    ]
    cross_side_employees = [
        employee
        for employee in managed_employees
        if side_by_employee[employee.manager_id]
        != side_by_employee[employee.employee_id]
    ]
    counters = [
        Counter(
            row.costcenterid if row.costcenterid in tables.tree else None
            for row in rows
        )
        for rows in (
            tables.costs_raw,
            tables.cost_plans,
            tables.employees,
            cross_side_employees,
        )
    ]
    yield None, "kept", None, *(counter[None] for counter in counters)
    for node, path in tables.tree.items():
        new_path = path[path.index("G0020") :] if "G0020" in path else path
        yield node, get_side(node), "/".join(new_path), *(
            counter[node] for counter in counters
        )
