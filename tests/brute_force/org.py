"""Brute-force reference implementations of the org chart reports."""

from datetime import date, timedelta
from os.path import commonprefix

import numpy as np

from tests.brute_force.tables import (
    group_rows_by_subtree,
    group_by_key,
    build_root_paths,
    total,
    get_ancestor_chain,
)


def org_span_of_control(tables):
    active_salaries = {
        employee.employee_id: employee.salary or 0
        for employee in tables.employees
        if employee.left_on is None
    }
    paths = build_root_paths(_get_manager_by_employee(tables))
    manager_chains = {
        employee: [
            manager for manager in paths[employee][:-1] if manager in active_salaries
        ]
        for employee in paths
        if employee in active_salaries
    }
    for employee, managers in manager_chains.items():
        reports = [
            report for report in manager_chains if employee in manager_chains[report]
        ]
        direct_report_count = sum(
            manager_chains[report][-1] == employee for report in reports
        )
        yield employee, managers[-1] if managers else None, direct_report_count, len(
            reports
        ), sum(map(active_salaries.get, [employee, *reports]))


def org_inherited_costcenter(tables):
    cost_centers = _get_cost_center_by_employee(tables)
    managers = _get_manager_by_employee(tables)
    for employee in cost_centers:
        candidates = (
            (cost_centers[source], source, distance)
            for distance, source in enumerate(get_ancestor_chain(employee, managers))
        )
        yield employee, *next(
            (candidate for candidate in candidates if candidate[0] is not None),
            (None, None, None),
        )


def org_common_costcenter(tables):
    cost_centers = _get_cost_center_by_employee(tables)
    for employee, manager in _get_manager_by_employee(tables).items():
        employee_path, manager_path = (
            tables.tree.get(cost_centers.get(employee_id))
            for employee_id in (employee, manager)
        )
        if employee_path and manager_path:
            prefix_length = len(commonprefix([employee_path, manager_path]))
            yield employee, *(
                (
                    employee_path[prefix_length - 1],
                    len(employee_path) - prefix_length,
                    len(manager_path) - prefix_length,
                )
                if prefix_length
                else (None,) * 3
            )


def cost_per_head(tables):
    staff = group_rows_by_subtree(
        tables.tree,
        [employee for employee in tables.employees if employee.left_on is None],
    )
    costs = group_rows_by_subtree(
        tables.tree,
        [row for row in tables.costs_raw if row.date and row.date.year == 2025],
    )
    for node in tables.tree:
        headcount = len(staff[node])
        cents = total(costs[node]) or 0
        yield node, headcount, sum(
            employee.salary or 0 for employee in staff[node]
        ), cents, (cents / headcount if headcount else None)


def org_turnover_monthly(tables):
    paths = build_root_paths(_get_manager_by_employee(tables))
    tenures = {
        row.employee_id: (row.hired_on or date.min, row.left_on or date.max)
        for row in tables.employees
    }
    days_by_month = group_by_key(
        (day.replace(day=1), day)
        for day in (date(2024, 1, 1) + timedelta(n) for n in range(731))
    )
    for manager, team_tenures in group_by_key(
        (manager_id, tenures[employee])
        for employee in paths
        for manager_id in paths[employee][:-1]
    ).items():
        team_tenures = [
            (hired_on, left_on)
            for hired_on, left_on in team_tenures
            if hired_on <= left_on
        ]
        for month, days in days_by_month.items():
            daily_headcounts = [
                sum(hired_on <= day < left_on for hired_on, left_on in team_tenures)
                for day in days
            ]
            hires, leavers = (
                sum(month <= tenure[index] <= days[-1] for tenure in team_tenures)
                for index in (0, 1)
            )
            avg_headcount = sum(daily_headcounts) / len(days)
            yield manager, month, hires, leavers, daily_headcounts[-1], avg_headcount, (
                leavers / avg_headcount if avg_headcount else None
            )


def settle_reciprocal_costs(tables):
    active_ids = {
        employee.employee_id
        for employee in tables.employees
        if employee.left_on is None
    }
    center_by_employee = {
        employee: center
        for employee, center in _get_cost_center_by_employee(tables).items()
        if employee in active_ids and center is not None
    }
    postings = group_by_key((row.costcenterid, row) for row in tables.costs_raw)
    managers = _get_manager_by_employee(tables)
    centers = list({*center_by_employee.values(), *postings} - {None})
    service_units = np.diag(
        [float(center not in center_by_employee.values()) for center in centers]
    )
    for employee, center in center_by_employee.items():
        for supplier in {center, center_by_employee.get(managers[employee], center)}:
            service_units[centers.index(supplier), centers.index(center)] += 1
    shares = service_units / service_units.sum(axis=1, keepdims=True)
    direct_costs = [total(postings[center]) or 0 for center in centers]
    cross_charge_shares = shares - np.diag(shares.diagonal())
    gross_costs = np.linalg.solve(
        np.eye(len(centers)) - cross_charge_shares.T, direct_costs
    )
    return zip(centers, direct_costs, gross_costs, gross_costs * shares.diagonal())


def _get_manager_by_employee(tables):
    return {employee.employee_id: employee.manager_id for employee in tables.employees}


def _get_cost_center_by_employee(tables):
    return {
        employee.employee_id: employee.costcenterid for employee in tables.employees
    }
