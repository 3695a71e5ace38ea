"""Tests that compare reports with their reference SQL and brute-force Python implementations."""

from importlib import import_module

import pytest

from rootward.plans.catalog import get_reports
from tests.brute_force import EXPECTED, Tables
from tests.comparing import assert_matches_sql, assert_rows_equal, get_physical_plan

REPORTS = get_reports()
SQL_STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            import_module(f"{report.__module__}_sql"), name.upper(), None
        )
    )
}

CORE_REPORTS = [
    "descendants",
    "closure",
    "facts_under",
    "rollup_all",
    "level_drilldown",
]
OUTLINE_REPORT = "store_costs_in_outline_order"

# One report for each operator that computes statistics on its input before processing it.
MEASURING_REPORTS = [
    "materialize_levels",
    "cost_hotspots",
    "rollup_count_once",
    "genealogy_recall",
    "bi_cost_extract",
]


def assert_matches_reference(name, result_df, data_dir):
    brute_force_results = [EXPECTED[name](Tables(data_dir))] if name in EXPECTED else []
    if name in SQL_STATEMENTS:
        assert_matches_sql(
            result_df, SQL_STATEMENTS[name], data_dir, *brute_force_results
        )
    else:
        assert_rows_equal(result_df, *brute_force_results)


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name in SQL_STATEMENTS | EXPECTED]
)
def test_matches_reference_on_edge_case_tables(spark, awkward_tables, name):
    result_df = REPORTS[name](spark, awkward_tables)
    assert_matches_reference(name, result_df, awkward_tables)
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "Python")
    )


@pytest.mark.parametrize(
    "name",
    CORE_REPORTS
    + ["monthly_cost_outliers", "bom_similar_products", "genealogy_configurations"],
)
def test_matches_reference_on_sample_tables(spark, small_tables, name):
    assert_matches_reference(name, REPORTS[name](spark, small_tables), small_tables)


@pytest.mark.parametrize(
    "name",
    ["share_of_parent", "batch_subtree_totals", "bom_date_comparison", OUTLINE_REPORT],
)
def test_matches_reference_without_broadcast_joins(
    spark, no_broadcast, small_tables, name
):
    assert_matches_reference(name, REPORTS[name](spark, small_tables), small_tables)


@pytest.mark.parametrize(
    "name",
    [*MEASURING_REPORTS, "repair_hierarchy", "bom_phase_out_impact", OUTLINE_REPORT],
)
def test_matches_reference_on_empty_tables(spark, empty_tables, name):
    assert_matches_reference(name, REPORTS[name](spark, empty_tables), empty_tables)
