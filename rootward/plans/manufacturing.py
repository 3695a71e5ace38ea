"""Reports on bills of materials (BOMs) and the genealogy of built units."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from rootward.analytics import bom, genealogy
from rootward.jobs.findings import store_findings
from rootward.sources.tables import read_table
from rootward.sources.warehouse import Warehouse

EARLIER_DAY = date(2024, 7, 1)
DESIGN_DAY = date(2025, 7, 1)


def bom_explosion(
    spark: SparkSession, data_dir: str, day: date = DESIGN_DAY
) -> DataFrame:
    """Compute the total quantity of each component per unit of product, across all BOM levels."""
    return bom.explode_products(*_load_bom(spark, data_dir, day))


def bom_indented(
    spark: SparkSession, data_dir: str, day: date = DESIGN_DAY
) -> DataFrame:
    """Return each product's full structure as an indented BOM, with lines numbered depth-first."""
    return bom.build_indented_bom(*_load_bom(spark, data_dir, day))


def bom_where_used(
    spark: SparkSession, data_dir: str, day: date = DESIGN_DAY
) -> DataFrame:
    """Count the assemblies and products that use each component, directly or transitively."""
    return bom.build_where_used(*_load_bom(spark, data_dir, day))


def bom_cost_rollup(
    spark: SparkSession, data_dir: str, day: date = DESIGN_DAY
) -> DataFrame:
    """Compute the rolled-up unit cost of each material."""
    return bom.roll_up_material_costs(*_load_bom(spark, data_dir, day))


def bom_phase_out_impact(
    spark: SparkSession, data_dir: str, day: date = DESIGN_DAY
) -> DataFrame:
    """Report the materials made obsolete by phasing out each product or component, and their value."""
    return bom.compute_phase_out_impact(*_load_bom(spark, data_dir, day))


def bom_loops(spark: SparkSession, data_dir: str, day: date = DESIGN_DAY) -> DataFrame:
    """Find materials that contain themselves, grouped by cycle so each cycle can be fixed as a whole."""
    return bom.find_bom_cycles(
        bom.get_links_as_of(read_table(spark, data_dir, "bom_links"), day)
    )


def bom_low_level_codes(
    spark: SparkSession, data_dir: str, day: date = DESIGN_DAY
) -> DataFrame:
    """Compute each material's low-level code: its deepest BOM level, which determines the planning order."""
    return bom.compute_low_level_codes(*_load_bom(spark, data_dir, day))


def bom_net_requirements(
    spark: SparkSession, data_dir: str, day: date = DESIGN_DAY
) -> DataFrame:
    """Compute the quantities to make or buy at each level to meet customer demand, net of stock."""
    return bom.compute_net_requirements(*_load_bom(spark, data_dir, day))


def bom_date_comparison(
    spark: SparkSession,
    data_dir: str,
    old_day: date = EARLIER_DAY,
    new_day: date = DESIGN_DAY,
) -> DataFrame:
    """Compare each product's exploded BOM between two dates and return the changed component quantities."""
    bom_lines_df = read_table(spark, data_dir, "bom_links")
    materials_df = read_table(spark, data_dir, "materials")
    return bom.diff_bom_between_dates(bom_lines_df, materials_df, old_day, new_day)


def approx_component_counts(
    spark: SparkSession, data_dir: str, day: date = DESIGN_DAY
) -> DataFrame:
    """Estimate the distinct component count of each assembly or product across all levels."""
    return bom.count_components(
        bom.get_links_as_of(read_table(spark, data_dir, "bom_links"), day)
    )


def bom_similar_products(
    spark: SparkSession, data_dir: str, day: date = DESIGN_DAY, percent: int = 60
) -> DataFrame:
    """Find product pairs that share most of their base parts, as candidates for a common design."""
    return bom.find_similar_products(
        *_load_bom(spark, data_dir, day), Fraction(percent, 100)
    )


def genealogy_configurations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group end units whose as-built configuration is identical at every level."""
    return genealogy.group_by_configuration(read_table(spark, data_dir, "built_units"))


def genealogy_end_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each built or installed unit to its top-level end unit."""
    return genealogy.resolve_end_units(read_table(spark, data_dir, "built_units"))


def genealogy_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end units containing material from a defective lot, and write untraceable units to a staging table."""
    suspect_units_df = genealogy.find_suspect_units(
        read_table(spark, data_dir, "built_units")
    )
    table = Warehouse.for_one_run(spark).staging("untraceable_units")
    store_findings(
        table,
        genealogy.find_untraceable_units(suspect_units_df),
        "units of suspect lots have no end unit",
    )
    return genealogy.build_recall_list(suspect_units_df)


def genealogy_versus_bom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deviations between each unit's installed components and the BOM as of its build date."""
    return genealogy.find_bom_deviations(
        read_table(spark, data_dir, "built_units"),
        read_table(spark, data_dir, "bom_links"),
    )


def _load_bom(
    spark: SparkSession, data_dir: str, day: date
) -> tuple[DataFrame, DataFrame]:
    """Return the BOM links valid on ``day`` and the materials table."""
    return bom.get_links_as_of(
        read_table(spark, data_dir, "bom_links"), day
    ), read_table(spark, data_dir, "materials")
