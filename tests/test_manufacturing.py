"""Tests for bill of materials (BOM) and genealogy edge cases that the SQL comparisons cannot cover."""

import pytest

from rootward.analytics import bom, genealogy
from rootward.errors import LoopError
from rootward.sources.tables import SCHEMAS
from tests.building import make_df
from tests.comparing import collect_row_counts

LINKS_SCHEMA = "parent_id long, component_id long, quantity long"


@pytest.fixture(scope="module")
def product(spark):
    return make_df(
        spark,
        [(0, "Pump", "product", 0, 0, 1), (999, "Screw", "bought", 1, 0, 0)],
        SCHEMAS["materials"],
    )


def test_shared_assemblies_do_not_cause_exponential_work(spark, product):
    """Use ten levels of twenty assemblies, where each assembly contains every item in the next level."""
    levels = [
        [0],
        *(range(20 * level, 20 * level + 20) for level in range(1, 11)),
        [999],
    ]
    links_df = make_df(
        spark,
        [
            (a, b, 1)
            for parents, components in zip(levels, levels[1:])
            for a in parents
            for b in components
        ],
        LINKS_SCHEMA,
    )
    assert (0, 999, 20**10, 11, 11) in collect_row_counts(
        bom.explode_products(links_df, product)
    )
    assert (0, 100 * 20**10, False) in collect_row_counts(
        bom.roll_up_material_costs(links_df, product)
    )


@pytest.mark.parametrize("quantity", [1, 10**6])
def test_bom_explosion_raises_on_cycle_reachable_from_product(spark, product, quantity):
    links_df = make_df(
        spark, [(0, 1, 1), (1, 2, quantity), (2, 1, quantity)], LINKS_SCHEMA
    )
    with pytest.raises(LoopError, match="product 0"):
        bom.explode_products(links_df, product)
    with pytest.raises(LoopError, match="0 > 1 > 2 > 1"):
        bom.build_indented_bom(links_df, product)


def test_deep_bom_is_not_reported_as_cycle(spark, product):
    links_df = make_df(
        spark,
        [(n, n + 1, 2) for n in range(22)] + [(50, 50, 1), (50, 3, 1)],
        LINKS_SCHEMA,
    )
    assert collect_row_counts(bom.explode_products(links_df, product)) == {
        (0, n, 2**n, n, n): 1 for n in range(1, 23)
    }


def test_reports_suspect_units_without_end_unit(spark):
    rows = [
        (1, None, None, None),
        (2, 1, "bad", None),
        (3, 9, "bad", True),
        (4, 4, "bad", False),
        (5, 9, "ok", False),
    ]
    units_df = make_df(
        spark, rows, "unit_id long, parent_unit_id long, lot string, defective boolean"
    )
    suspects_df = genealogy.find_suspect_units(units_df)
    assert collect_row_counts(genealogy.build_recall_list(suspects_df)) == {
        ("bad", 1, 1, 0): 1
    }
    untraceable_df = genealogy.find_untraceable_units(suspects_df).select(
        "unit_id", "status"
    )
    assert dict(untraceable_df.collect()) == {3: "missing_parent", 4: "loop"}
