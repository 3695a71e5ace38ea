"""Brute-force reference implementations of the cost and spending reports."""

from collections import Counter
from datetime import date
from functools import cache
from statistics import median

from tests.brute_force.tables import (
    group_rows_by_subtree,
    build_children_map,
    group_by_key,
    get_parent_from_path,
    total,
)


def subtree_cost_report(tables):
    member_counts = Counter(
        node for paths in tables.paths.values() for path in paths for node in path
    )
    rows_by_node = group_by_key(
        (node, row)
        for row, path in tables.along_paths(tables.costs_raw)
        for node in path
    )
    for node, count in member_counts.items():
        rows = rows_by_node[node]
        direct_cost, descendant_cost = (
            total(row for row in rows if (row.costcenterid == node) == is_direct)
            for is_direct in (True, False)
        )
        yield node, count, len(rows), direct_cost, descendant_cost, total(rows)


def rollup_monthly(tables):
    row_paths = tables.along_paths(_dated(tables))
    groups = group_by_key(
        ((node, row.date.year, row.date.month), row)
        for row, path in row_paths
        for node in path
    )
    monthly_totals = {key: total(rows) or 0 for key, rows in groups.items()}
    for (node, year, month), cents in monthly_totals.items():
        year_to_date = sum(
            monthly_totals.get((node, year, ytd_month), 0)
            for ytd_month in range(1, month + 1)
        )
        yield node, date(year, month, 1), cents, year_to_date, monthly_totals.get(
            (node, year - 1, month)
        )


def plan_versus_actual(tables):
    latest_plans = {
        (plan.costcenterid, plan.plan_year): plan
        for plan in sorted(tables.cost_plans)
        if plan.plan_year
    }
    plans = group_by_key(
        ((node, row.plan_year), row)
        for row, path in tables.along_paths(latest_plans.values())
        for node in path
    )
    costs = group_by_key(
        ((node, row.date.year), row)
        for row, path in tables.along_paths(_dated(tables))
        for node in path
    )
    for key in {*plans, *costs}:
        planned = total(plans[key])
        actual = total(costs[key])
        yield *key, planned, actual, (actual or 0) - (planned or 0)


def batch_subtree_totals(tables):
    row_paths = tables.along_paths(tables.costs_raw)
    for (
        request_id,
        _,
        node,
        include_self,
        start_date,
        end_date,
    ) in tables.report_requests:
        rows = [
            row
            for row, path in row_paths
            if node in (path if include_self else path[:-1])
        ]
        if start_date or end_date:
            rows = [
                row
                for row in rows
                if row.date
                and (start_date or date.min) <= row.date <= (end_date or date.max)
            ]
        yield request_id, len(rows), total(rows)


def reader_scope_totals(tables):
    for reader, requests in group_by_key(
        (row.employee_id, row) for row in tables.report_requests
    ).items():
        covered_nodes = {
            node
            for node, path in tables.tree.items()
            if any(
                request.costcenterid in (path if request.include_self else path[:-1])
                for request in requests
            )
        }
        rows = [row for row in tables.costs_raw if row.costcenterid in covered_nodes]
        yield reader, len(requests), len(covered_nodes), len(rows), total(rows)


def level_period_cube(tables):
    def build_grouping_key(path, day, level_depth, period_depth):
        period = (day.year, (day.month + 2) // 3)
        return (
            level_depth,
            period_depth,
            *path[:level_depth],
            *[None] * (3 - level_depth),
            *period[:period_depth],
            *[None] * (2 - period_depth),
        )

    groups = group_by_key(
        (build_grouping_key(path, row.date, level_depth, period_depth), row)
        for row, path in tables.along_paths(_dated(tables))
        for level_depth in range(min(len(path), 3) + 1)
        for period_depth in range(3)
    )
    return [(*key, len(rows), total(rows)) for key, rows in groups.items()]


def monthly_cost_outliers(tables):
    for node, rows in group_rows_by_subtree(tables.tree, _dated(tables)).items():
        amounts_by_month = group_by_key(
            (row.date.replace(day=1), row.amount or 0) for row in rows
        )
        monthly_totals = {
            month: sum(amounts) for month, amounts in amounts_by_month.items()
        }
        median_cents = median(monthly_totals.values())
        median_abs_deviation = median(
            abs(cents - median_cents) for cents in monthly_totals.values()
        )
        for month, cents in monthly_totals.items():
            if len(monthly_totals) >= 12 and 0 < 5 * median_abs_deviation < abs(
                cents - median_cents
            ):
                yield node, month, cents, median_cents, median_abs_deviation


def share_of_parent(tables):
    subtree_rows = group_rows_by_subtree(tables.tree, tables.costs_raw)
    children = build_children_map(tables.tree)
    totals = {node: total(subtree_rows[node]) or 0 for node in tables.tree}
    for node, path in tables.tree.items():
        shares = (
            totals[node] / totals[ancestor] if totals.get(ancestor) else None
            for ancestor in (get_parent_from_path(path), path[0])
        )
        rank = 1 + sum(
            totals[sibling] > totals[node]
            for sibling in children[get_parent_from_path(path)]
        )
        yield node, get_parent_from_path(path), totals[node], *shares, rank


def top_spenders_under_node(tables):
    direct_costs = _sum_direct_costs(
        row for row in tables.costs_raw if row.amount is not None
    )
    for ancestor, nodes in group_by_key(
        (ancestor_id, node)
        for node in direct_costs
        for ancestor_id in tables.tree.get(node, [])[:-1]
    ).items():
        for rank, node in enumerate(
            sorted(nodes, key=lambda node: (-direct_costs[node], node))[:3], 1
        ):
            yield ancestor, rank, node, direct_costs[node]


def allocate_to_leaves(tables):
    direct_costs = _sum_direct_costs(tables.costs_raw)
    children = build_children_map(tables.tree)
    for node, path in tables.tree.items():
        allocated = 0.0
        for ancestor in path[:-1]:
            allocated = (allocated + direct_costs[ancestor]) / len(children[ancestor])
        if not children[node]:
            yield node, direct_costs[node], allocated, direct_costs[node] + allocated


def cost_hotspots(tables):
    rows = [
        row
        for row in tables.costs_raw
        if (row.amount or 0) > 0 and row.costcenterid in tables.tree
    ]
    direct_costs = _sum_direct_costs(rows)
    children = build_children_map(tables.tree)
    subtree_rows = group_rows_by_subtree(tables.tree, rows)

    @cache
    def compute_residual(node):
        return direct_costs[node] + sum(
            compute_residual(child) for child in children[node] if not is_hotspot(child)
        )

    def is_hotspot(node):
        return (
            compute_residual(node) > 0
            and 1000 * compute_residual(node) >= direct_costs.total()
        )

    return [
        (node, len(path), compute_residual(node), total(subtree_rows[node]))
        for node, path in tables.tree.items()
        if is_hotspot(node)
    ]


def explain_yearly_change(tables):
    subtree_rows = group_rows_by_subtree(tables.tree, _dated(tables))
    children = build_children_map(tables.tree)
    sign_by_year = {2024: -1, 2025: 1}
    change = {
        node: sum(
            sign_by_year.get(row.date.year, 0) * (row.amount or 0)
            for row in subtree_rows[node]
        )
        for node in tables.tree
    }
    for node in tables.tree:
        drill_path = [node]
        while children[drill_path[-1]]:
            drill_path.append(
                min(
                    children[drill_path[-1]],
                    key=lambda child: (-abs(change[child]), child),
                )
            )
        if drill_path[1:]:
            yield node, change[node], drill_path[1], drill_path[-1], change[
                drill_path[-1]
            ]


def dormant_subtrees(tables):
    subtree_rows = group_rows_by_subtree(tables.tree, _dated(tables))
    last_posting_dates = {
        node: max((row.date for row in subtree_rows[node]), default=None)
        for node in tables.tree
    }
    dormant_nodes = {
        node
        for node, day in last_posting_dates.items()
        if day is None or day < date(2025, 7, 1)
    }
    for node in dormant_nodes:
        if get_parent_from_path(tables.tree[node]) not in dormant_nodes:
            yield node, sum(
                node in path for path in tables.tree.values()
            ), last_posting_dates[node]


def _dated(tables):
    return [row for row in tables.costs_raw if row.date]


def _sum_direct_costs(rows):
    totals = Counter()
    for row in rows:
        totals[row.costcenterid] += row.amount or 0
    return totals
