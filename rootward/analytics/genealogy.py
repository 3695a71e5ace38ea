"""As-built genealogy reports that trace which units were installed in which. Duplicate scans are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.analytics.bom import filter_valid_bom_lines
from rootward.functions.values import sum_or_zero, is_valid_on
from rootward.operators.climb import ROOTED, climb
from rootward.operators.traversal import as_nodes
from rootward.operators.walk import propagate_topologically
from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import measured, materialize_if_needed
from rootward.scale.skew import skew_join

TRACED = "traced"


def resolve_end_units(units: DataFrame) -> DataFrame:
    """Resolve each unit's end unit and depth. ``status`` gives the reason when a unit cannot be traced."""
    return _trace_to_end_units(units, "material_id", from_top=["material_id"]).select(
        "unit_id",
        "status",
        "end_unit_id",
        F.col("top_material_id").alias("end_material_id"),
        (F.col("steps") + 1).alias("depth"),
    )


def find_suspect_units(units: DataFrame) -> DataFrame:
    """Return all units from lots that contain a defective unit, with their ``status`` and ``end_unit_id``."""
    defective_lots = measured(units.where("defective").select("lot").distinct())
    traced = _trace_to_end_units(units, "lot", "defective").select(
        "lot", "unit_id", "defective", "status", "end_unit_id"
    )
    return skew_join(
        traced.where(F.col("lot").isNotNull()), defective_lots, "lot", "left_semi"
    )


def build_recall_list(suspect_units: DataFrame) -> DataFrame:
    """Count installed and defective units per lot and end unit, given the output of :func:`find_suspect_units`."""
    return (
        suspect_units.where(F.col("status") == TRACED)
        .groupBy("lot", "end_unit_id")
        .agg(
            F.count("*").alias("units"),
            F.count_if("defective").alias("defective_units"),
        )
    )


def find_untraceable_units(suspect_units: DataFrame) -> DataFrame:
    """Return the units from :func:`find_suspect_units` that a recall cannot locate due to a broken parent chain."""
    return suspect_units.where(F.col("status") != TRACED).drop("end_unit_id")


def find_bom_deviations(units: DataFrame, bom_links: DataFrame) -> DataFrame:
    """Return the unit-component pairs whose as-built quantity differs from the BOM valid on the build date."""
    units = materialize_if_needed(
        units.select(
            "unit_id", "parent_unit_id", "material_id", "quantity", "built_on"
        ).distinct()
    )
    units_to_check = units.select(
        "unit_id", F.col("material_id").alias("parent_id"), "built_on"
    ).dropna()
    bom_quantities = (
        filter_valid_bom_lines(bom_links)
        .groupBy("parent_id", "component_id", "valid_from", "valid_to")
        .agg(F.sum("quantity").alias("designed"))
    )
    as_designed = skew_join(units_to_check, bom_quantities, "parent_id").where(
        is_valid_on(F.col("built_on"))
    )
    as_built = (
        units.where(F.col("material_id").isNotNull() & (F.col("quantity") > 0))
        .select("parent_unit_id", "material_id", "quantity")
        .toDF("unit_id", "component_id", "fitted")
    )
    return (
        as_designed.select("unit_id", "component_id", "designed")
        .unionByName(
            skew_join(
                as_built, units_to_check.select("unit_id"), "unit_id", "left_semi"
            ),
            True,
        )
        .groupBy("unit_id", "component_id")
        .agg(
            sum_or_zero("designed").alias("designed_quantity"),
            sum_or_zero("fitted").alias("fitted_quantity"),
        )
        .where(F.col("designed_quantity") != F.col("fitted_quantity"))
    )


def group_by_configuration(units: DataFrame) -> DataFrame:
    """Return each end unit with its ``units`` count and the smallest id and size of its configuration group.

    Units share a configuration if they have the same material and, recursively, matching children in the same
    quantities, in any order. Each unit gets a 128-bit fingerprint, computed bottom-up as two sums of child hashes.
    Summing is order-independent and allows partial aggregation for units with very many children.
    """
    units = materialize_if_needed(
        units.select("unit_id", "parent_unit_id", "material_id", "quantity").distinct()
    )
    fingerprint_cols = ("print_a", "print_b")
    sum_type = "decimal(38,0)"

    def hash_subtree(salt: str) -> Column:
        # JSON distinguishes a null quantity from a null material, which hashing the raw values would not.
        return F.xxhash64(
            F.lit(salt),
            F.to_json(F.struct("quantity", "material_id", *fingerprint_cols)),
        ).cast(sum_type)

    initial_cols = {
        "is_end": F.col("parent_unit_id").isNull(),
        "units": F.lit(1).cast("long"),
    }
    propagated = propagate_topologically(
        units.withColumns(
            initial_cols | dict.fromkeys(fingerprint_cols, F.lit(0).cast(sum_type))
        ).drop("parent_unit_id"),
        units.select("unit_id", "parent_unit_id"),
        at="unit_id",
        source="unit_id",
        target="parent_unit_id",
        send={
            "units": F.col("units"),
            **{name: hash_subtree(name) for name in fingerprint_cols},
        },
        combine=dict.fromkeys(("units", *fingerprint_cols), F.sum),
    )
    end_units = checkpoint(
        propagated.where("is_end").withColumn(
            "build", F.struct("material_id", *fingerprint_cols)
        )
    )
    configurations = end_units.groupBy("build").agg(
        F.min("unit_id").alias("configuration_id"), F.count("*").alias("built_alike")
    )
    return skew_join(end_units, configurations, "build").select(
        "unit_id", "material_id", "units", "configuration_id", "built_alike"
    )


def _trace_to_end_units(
    units: DataFrame, *columns: str, from_top: list[str] | None = None
) -> DataFrame:
    nodes = as_nodes(
        units.select("unit_id", "parent_unit_id", *columns).distinct(),
        "unit_id",
        "parent_unit_id",
    )
    traced = climb(nodes, from_top or []).replace(ROOTED, TRACED, "status")
    return traced.withColumnsRenamed({"id": "unit_id", "top_id": "end_unit_id"})
