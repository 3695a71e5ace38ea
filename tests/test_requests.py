"""Tests for batched subtree requests: exact totals, and pre-aggregation of the days between request cutoffs."""

from datetime import date, timedelta
from itertools import product

import pytest

from rootward.analytics.requests import compute_request_totals
from rootward.sources.tables import COSTS_SCHEMA, SCHEMAS
from tests.building import make_df, make_posting
from tests.measuring import QueryRun

DAYS = [date(2025, 1, 1) + timedelta(days) for days in range(200)]


def run_requests(spark, paths, posted, asked):
    return compute_request_totals(
        make_df(
            spark,
            [(path[-1], path) for path in paths],
            "id string, hierarchy array<string>",
        ),
        make_df(spark, posted, COSTS_SCHEMA),
        make_df(
            spark,
            [(request_id, 0, *request) for request_id, request in enumerate(asked)],
            SCHEMAS["report_requests"],
        ),
    )


def brute_force_requests(paths, posted, asked):
    for request_id, (node, include_self, start_date, end_date) in enumerate(asked):
        amounts = [
            amount
            for (_, day, amount, costcenter, _), path in product(posted, paths)
            if costcenter == path[-1] and node in (path if include_self else path[:-1])
            if not (start_date or end_date)
            or day
            and (start_date or date.min) <= day <= (end_date or date.max)
        ]
        non_null_amounts = [amount for amount in amounts if amount is not None]
        yield request_id, len(amounts), (
            int(100 * sum(non_null_amounts)) if non_null_amounts else None
        )


def test_days_between_cutoffs_are_not_shuffled_per_ancestor(spark, no_broadcast):
    groups = ["r", "a", "b", "c"]
    paths = [[*groups, f"leaf{n}"] for n in range(20)]
    postings = [
        make_posting(path[-1], 1, str(day)) for path, day in product(paths, DAYS)
    ]
    requests = [
        (node, True, DAYS[n], DAYS[-n - 1])
        for n, node in enumerate([*groups, *(path[-1] for path in paths)])
    ]
    run = QueryRun(run_requests(spark, paths, postings, requests))
    assert sorted(run.rows) == list(brute_force_requests(paths, postings, requests))
    assert run.shuffled_rows() < 2.5 * len(postings)


@pytest.mark.parametrize("often_asked", ["", "rb", "rabc"])
def test_edge_cases_match_brute_force_with_few_and_many_cutoffs(
    spark, either_strategy, often_asked
):
    paths = [
        list(path)
        for path in ("r", "ra", "ra", "rc", "rab", "rab", "rcb", "rabd", "rabd", "rcbd")
    ]
    postings = [
        make_posting(node, n + 1, str(DAYS[n]))
        for node, n in product(["r", "a", "b", "d", "x", None], (0, 3, 4, 60))
    ]
    postings += [
        *[make_posting("d", 7, None)] * 2,
        make_posting("c", None, str(DAYS[3])),
        make_posting("b", -2, "9999-12-31"),
    ]
    date_bounds = [None, DAYS[3], DAYS[4]]
    requests = list(
        product(
            ["r", "a", "b", "c", "x", None],
            [True, False, None],
            date_bounds,
            date_bounds,
        )
    )
    requests += [("d", True, DAYS[1], DAYS[3]), ("a", True, DAYS[5], date.max)]
    requests += [
        (node, n % 2 == 0, DAYS[n], DAYS[2 * n])
        for node, n in product(often_asked, range(40))
    ]
    assert sorted(run_requests(spark, paths, postings, requests).collect()) == list(
        brute_force_requests(paths, postings, requests)
    )


@pytest.mark.parametrize("empty", ["paths", "posted", "asked"])
def test_handles_empty_input_table(spark, empty):
    tables = {
        "paths": [["r"]],
        "posted": [make_posting("r", 1)],
        "asked": [("r", True, None, None)],
    } | {empty: []}
    assert run_requests(spark, **tables).collect() == list(
        brute_force_requests(**tables)
    )
