"""Test sketches against exact values, and models against held-out or injected rows."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from rootward.models import orphans, routing, seasons, trends, unusual
from rootward.operators.levels import from_levels
from rootward.operators.sketches import estimate_descendant_counts
from rootward.plans import (
    estimates,
    estimates_sql,
    levels,
    manufacturing,
    manufacturing_sql,
)
from rootward.plans.inputs import load_all_paths, read_costs, read_nodes, load_tree
from tests.building import make_df, links, postings
from tests.comparing import assert_rows_equal, collect_row_counts, connect_duckdb

TREE_SCHEMA = "id string, hierarchy array<string>"


@pytest.fixture(scope="module")
def tree(spark, medium_tables):
    return load_tree(spark, medium_tables)


def exact(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_close_counts(estimated: dict, expected: dict):
    assert estimated.keys() == expected.keys()
    assert all(
        abs(estimated[key] - count) <= max(0.05 * count, 2)
        for key, count in expected.items()
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_approx_distinct_postings_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimated = dict(estimates.approx_distinct_postings(spark, data_dir).collect())
    assert_close_counts(
        estimated, dict(exact(data_dir, estimates_sql.EXACT_DISTINCT_POSTINGS))
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_approx_quantiles_are_observed_amounts_within_half_percent_rank_error(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    amounts = dict(exact(data_dir, estimates_sql.SORTED_AMOUNTS))
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (node, len(values)) for node, values in amounts.items()
    )
    for node, n, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for rank, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value
                in amounts[node][
                    max(math.floor((rank - 0.005) * n) - 1, 0) : math.ceil(
                        (rank + 0.005) * n
                    )
                ]
            )


def test_approx_component_counts_are_within_five_percent(spark, awkward_tables):
    rows = manufacturing.approx_component_counts(spark, awkward_tables).collect()
    expected = exact(awkward_tables, manufacturing_sql.EXACT_COMPONENT_COUNTS)
    assert_close_counts(
        {row[:2]: row[2] for row in rows}, {row[:2]: row[2] for row in expected}
    )


def test_descendant_estimates_handle_large_overlapping_sets_in_cycle(
    spark, either_strategy
):
    edges = [(n, -1) for n in range(30_000)] + [(n, -2) for n in range(20_000, 50_000)]
    edges += [(-1, -3), (-2, -4), (-3, -4), (-4, -3)]
    estimated = dict(
        estimate_descendant_counts(links(spark, edges, "long"))
        .drop("children")
        .collect()
    )
    assert_close_counts(estimated, {-1: 30_000, -2: 30_000, -3: 50_004, -4: 50_004})


def test_level_columns_round_trip_to_paths(spark, awkward_tables):
    assert collect_row_counts(
        from_levels(levels.level_columns(spark, awkward_tables))
    ) == collect_row_counts(load_all_paths(spark, awkward_tables))


def test_multi_year_forecast_matches_least_squares_fit(spark):
    amounts = np.random.default_rng(1).integers(-50, 500, 48)
    costs_df = postings(
        spark,
        *(("a", amounts[t], f"{2020 + t // 12}-{t % 12 + 1:02}-10") for t in range(48)),
    )
    design_matrix = np.column_stack([np.tile(np.eye(12), (5, 1)), np.arange(60)])
    coefficients = np.linalg.lstsq(design_matrix[:48], amounts * 100, rcond=None)[0]
    rows = sorted(
        trends.forecast(
            make_df(spark, [("a", ["a"])], TREE_SCHEMA), costs_df, 2020, 2023
        ).collect()
    )
    assert [row.forecast_cents for row in rows] == pytest.approx(
        design_matrix[48:] @ coefficients
    )
    assert (rows[0].month, rows[0].trend_cents) == (
        date(2024, 1, 1),
        pytest.approx(coefficients[-1]),
    )


def test_division_predictions_meet_accuracy_threshold_on_held_out_postings(
    spark, small_tables
):
    rows = estimates.predict_posting_division(spark, small_tables).collect()
    labeled_rows = [row for row in rows if row.actual_division]
    assert all(
        row.date is None or row.date >= estimates.TRAIN_BEFORE for row in labeled_rows
    )
    assert all(row.predicted_division for row in rows)
    assert (
        np.mean([row.actual_division == row.predicted_division for row in labeled_rows])
        > 0.65
    )
    matches_by_division = defaultdict(list)
    for row in labeled_rows:
        matches_by_division[row.actual_division].append(
            row.actual_division == row.predicted_division
        )
    expected = [
        (division, len(matches), np.mean(matches))
        for division, matches in matches_by_division.items()
    ]
    assert_rows_equal(
        estimates.posting_division_accuracy(spark, small_tables), expected
    )


def test_predictions_use_only_training_rows_and_ignore_case(spark):
    tree_df = make_df(
        spark,
        [("r", ["r"]), ("a", ["r", "a"]), ("b", ["r", "b"]), ("c", ["r", "c"])],
        TREE_SCHEMA,
    )
    train_rows = [("a", 1, "2024-01-01", None, "steel")] * 30 + [
        ("b", 1, "2024-01-01", None, "paper")
    ] * 20
    test_rows = [
        ("c", 1, "2025-01-01", None, text)
        for text in ("PAPER 1", "x " * 5000 + "paper", "unseen", None)
    ] * 40
    predictions_df = routing.predict_divisions(
        tree_df, postings(spark, *train_rows, *test_rows), "r", date(2025, 1, 1)
    )
    assert collect_row_counts(predictions_df.select("cue", "predicted_division")) == {
        ("paper", "b"): 80,
        ("", "a"): 80,
    }
    untrained_df = routing.predict_divisions(
        tree_df, postings(spark, *test_rows), "r", date(2025, 1, 1)
    )
    assert collect_row_counts(untrained_df.select("predicted_division")) == {
        (None,): 160
    }


def test_seasonality_clusters_are_compact_and_consistent(spark, medium_tables):
    monthly_counts = defaultdict(lambda: np.zeros(12))
    sql = "SELECT costcenterid, month(date) FROM costs_raw WHERE costcenterid IS NOT NULL AND date IS NOT NULL"
    for center, month in exact(medium_tables, sql):
        monthly_counts[center][month - 1] += 1
    rows = estimates.cluster_spending_seasons(spark, medium_tables).collect()
    assert {row[0]: row.postings for row in rows} == {
        key: n.sum() for key, n in monthly_counts.items() if n.sum() >= 24
    }

    points = np.array([monthly_counts[row[0]] / row.postings for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroid_distances = np.stack(
        [
            np.linalg.norm(points - points[labels == k].mean(axis=0), axis=1)
            for k in range(4)
        ],
        axis=1,
    )
    assigned_distances = centroid_distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.98
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_identical_profiles_share_cluster_when_fewer_profiles_than_clusters(spark):
    posting_dates = {"a": "2024-01-05", "b": "2025-01-09", "c": "2025-07-01"}
    rows = sorted(
        seasons.cluster_by_seasonality(
            postings(spark, *[(c, 1, day) for c, day in posting_dates.items()] * 24)
        ).collect()
    )
    assert rows[0].cluster == rows[1].cluster != rows[2].cluster
    assert [row.distance for row in rows] == [0, 0, 0]


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    tree_df = make_df(
        spark, [("a", ["r", "A", "a"]), ("b", ["r", "B", "b"])], TREE_SCHEMA
    )
    normal_rows = [
        ("a", 90 + n % 20, f"2025-0{6 + n % 3}-10", None, f"steel bar inv {n}")
        for n in range(3000)
    ]
    normal_rows += [
        ("b", 9 + n % 3, f"2025-{1 + n % 12:02}-10", None, f"taxi ride inv {n}")
        for n in range(3000)
    ]
    anomalous_rows = [
        ("a", 10, "2025-06-10", "amount", "steel bar"),
        ("a", 100, "2025-12-10", "timing", "steel bar"),
        ("a", 100, "2025-06-10", "wording", "Taxi ride"),
    ]
    ranked = unusual.rank_anomalies(
        tree_df, postings(spark, *normal_rows, *anomalous_rows)
    ).collect()
    assert sorted(row.rank for row in ranked) == [1, 2, 3]
    assert all(row.id == row.reason and row.branch == "A" for row in ranked)


def test_every_posting_has_finite_anomaly_score(spark, awkward_tables):
    costs_df = read_costs(spark, awkward_tables)
    scores = [
        row.score
        for row in unusual.score_postings(
            load_tree(spark, awkward_tables), costs_df
        ).collect()
    ]
    assert len(scores) == costs_df.count()
    assert all(math.isfinite(score) and score >= 0 for score in scores)


def test_anomalies_are_rare_and_ranked_consecutively(spark, small_tables):
    rows = sorted(
        estimates.score_unusual_postings(spark, small_tables)
        .select("rank", "score")
        .collect()
    )
    assert 0 < len(rows) < read_costs(spark, small_tables).count() / 10
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )


def test_suggests_parents_in_original_division_for_orphaned_groups(
    spark, medium_tables, tree
):
    paths = {row.id: row.hierarchy for row in tree.collect()}
    orphan_ids = sorted(
        {path[5] for path in paths.values() if path[0] == "G0001" and len(path) > 6}
    )[::3]
    parent_col = F.when(F.col("id").isin(orphan_ids), "nowhere").otherwise(
        F.col("parentid")
    )
    nodes_df = read_nodes(spark, medium_tables).withColumn("parentid", parent_col)
    suggestions = {
        row.id: row
        for row in orphans.suggest_parents(
            nodes_df, read_costs(spark, medium_tables)
        ).collect()
    }
    assert len(orphan_ids) >= 20
    assert (
        np.mean(
            [
                paths[suggestions[orphan_id].suggested_parentid][:2]
                == paths[orphan_id][:2]
                for orphan_id in orphan_ids
            ]
        )
        > 0.8
    )


def test_suggests_reachable_parent_for_every_orphaned_subtree(spark, awkward_tables):
    reachable_ids = {row.id for row in load_tree(spark, awkward_tables).collect()}
    suggestions = {
        row.id: row
        for row in estimates.suggest_orphan_parents(spark, awkward_tables).collect()
    }
    node_count = (
        read_nodes(spark, awkward_tables).select("id").dropna().distinct().count()
    )
    assert sum(row.costcenters for row in suggestions.values()) == node_count - len(
        reachable_ids
    )
    assert all(row.suggested_parentid in reachable_ids for row in suggestions.values())
    assert (suggestions["o3"].suggested_parentid, suggestions["o3"].basis) == (
        "G0021",
        "similar_id",
    )
    assert (suggestions["l1"].cause, suggestions["l1"].basis) == (
        "loop",
        "similar_words",
    )
