"""Reports on multi-level bills of materials (BOMs).

Assemblies are shared between parents, so paths to a component can far outnumber the links. All reports
except the indented BOM aggregate paths at each level instead of enumerating them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from functools import cache

from pyspark.errors import ArithmeticException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.errors import LoopError
from rootward.functions.paths import depth
from rootward.functions.values import cents, coalesce_zero, sum_or_zero, is_valid_on
from rootward.operators.dominators import dominator_tree
from rootward.operators.loops import (
    loop_members,
    condense_cycles,
    sum_over_reachable_nodes,
    to_component_ids,
)
from rootward.operators.similarity import find_similar_sets
from rootward.operators.sketches import estimate_descendant_counts
from rootward.operators.traversal import as_nodes
from rootward.operators.tree import aggregate_subtrees
from rootward.operators.walk import edge_col, spread, propagate_topologically, traverse
from rootward.scale.ranking import with_group_row_number
from rootward.scale.sizes import materialize_if_needed
from rootward.scale.skew import skew_join

# Depth at which a BOM explosion is checked for cycles before continuing.
UNUSUAL_DEPTH = 16


def filter_valid_bom_lines(bom_links: DataFrame) -> DataFrame:
    """Return the BOM lines with a non-null component and a positive quantity."""
    return bom_links.where(F.col("component_id").isNotNull() & (F.col("quantity") > 0))


def get_links_as_of(bom_links: DataFrame, as_of_date: date) -> DataFrame:
    """Return the links valid on ``as_of_date``, with quantities summed per ``parent_id`` and ``component_id``."""
    return _aggregate_links_by_day(bom_links, [as_of_date]).drop("day")


def explode_products(links: DataFrame, materials: DataFrame) -> DataFrame:
    """Return ``total_quantity``, ``min_level`` and ``max_level`` per product and component at any depth."""
    return _explode(links, _select_product_ids(materials))


def diff_bom_between_dates(
    bom_links: DataFrame, materials: DataFrame, old_date: date, new_date: date
) -> DataFrame:
    """Return the product-component pairs whose total quantity differs between two dates, using one traversal."""
    dates = sorted({old_date, new_date})
    products = _select_product_ids(materials).withColumn("day", F.explode(F.lit(dates)))
    requirements = _explode(
        _aggregate_links_by_day(bom_links, dates), products, per=["day"]
    )
    quantity_aggs = (
        sum_or_zero(F.when(F.col("day") == day, F.col("total_quantity"))).alias(name)
        for name, day in (("old_quantity", old_date), ("new_quantity", new_date))
    )
    comparison = requirements.groupBy("product_id", "component_id").agg(*quantity_aggs)
    return comparison.where(F.col("old_quantity") != F.col("new_quantity"))


def build_indented_bom(links: DataFrame, materials: DataFrame) -> DataFrame:
    """Build each product's indented BOM, with one row per path, numbered in depth-first order."""
    one = F.lit(1).cast("long")
    start = _select_product_ids(materials).withColumns(
        {
            "component_id": F.col("product_id"),
            "route": F.array("product_id"),
            "quantity": one,
            "extended_quantity": one,
        }
    )
    advance = {
        "component_id": edge_col("component_id"),
        "route": F.concat("route", F.array(edge_col("component_id"))),
        "quantity": edge_col("quantity"),
        "extended_quantity": F.col("extended_quantity") * edge_col("quantity"),
    }
    paths = traverse(
        start,
        links,
        at="component_id",
        source="parent_id",
        advance=advance,
        route="route",
    )
    lines = paths.withColumn("level", depth("route") - 1).where(F.col("level") > 0)
    names = materials.select(F.col("material_id").alias("component_id"), "name")
    numbered = with_group_row_number(
        skew_join(lines, names, "component_id", "left"),
        "line_no",
        ["route"],
        ["product_id"],
    )
    return numbered.select(
        "product_id",
        "line_no",
        "level",
        "component_id",
        "name",
        "quantity",
        "extended_quantity",
    )


def build_where_used(links: DataFrame, materials: DataFrame) -> DataFrame:
    """Count each component's direct parents, its ancestors at any level, and the products among those ancestors."""
    product_flags = _select_product_ids(materials).select(
        F.col("product_id").alias("id"), F.lit(1).alias("own_products")
    )
    parents = links.select(
        F.col("parent_id").alias("id"), F.lit(1).alias("own_users")
    ).distinct()
    parents = parents.join(product_flags, "id", "left")
    ancestor_counts = sum_over_reachable_nodes(
        as_nodes(links, "parent_id", "component_id"),
        parents.toDF("id", "users", "products"),
    )
    direct_counts = links.groupBy(F.col("component_id").alias("id")).agg(
        F.count("*").alias("direct_parents")
    )

    def exclude_self_unless_cyclic(name: str) -> Column:
        return coalesce_zero(name) - F.when(F.col("on_loop"), 0).otherwise(
            coalesce_zero(f"own_{name}")
        )

    return (
        direct_counts.join(ancestor_counts, "id")
        .join(parents, "id", "left")
        .select(
            "id",
            "direct_parents",
            exclude_self_unless_cyclic("users"),
            exclude_self_unless_cyclic("products"),
        )
        .toDF("component_id", "direct_parents", "all_parents", "products")
    )


def get_leaf_components(links: DataFrame, materials: DataFrame) -> DataFrame:
    """Return each ``product_id`` with every leaf component (``part_id``) reachable from it. Cycles are allowed."""
    nodes = as_nodes(links, "component_id", "parent_id")
    cycles = loop_members(nodes)
    products = _select_product_ids(materials).join(
        links.select(F.col("parent_id").alias("product_id")).distinct(), "product_id"
    )
    start = to_component_ids(
        products.withColumns({"id": F.col("product_id"), "reached": F.lit(True)}),
        cycles,
    )
    advance = {"id": edge_col("id")}
    combine = {"reached": F.max}
    reachable = spread(
        start,
        condense_cycles(nodes, cycles),
        at="id",
        source="parentid",
        advance=advance,
        combine=combine,
    )
    leaves = skew_join(
        reachable,
        links.select(F.col("parent_id").alias("id")).distinct(),
        "id",
        "left_anti",
    )
    return leaves.select("product_id", F.col("id").alias("part_id"))


def find_similar_products(
    links: DataFrame, materials: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return product pairs whose :func:`get_leaf_components` sets have Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(
        get_leaf_components(links, materials).toDF("id", "element"), threshold
    )
    product_pairs = pairs.toDF(
        "product_a", "product_b", "parts_a", "parts_b", "shared_parts"
    )
    return product_pairs.withColumn(
        "similarity", F.expr("shared_parts / (parts_a + parts_b - shared_parts)")
    )


def count_components(links: DataFrame) -> DataFrame:
    """Return each assembly's or product's direct component count and approximate count across all levels."""
    counts = estimate_descendant_counts(as_nodes(links, "component_id", "parent_id"))
    return counts.toDF("material_id", "direct_components", "all_components")


def roll_up_material_costs(links: DataFrame, materials: DataFrame) -> DataFrame:
    """Compute each material's rolled-up unit cost and flag whether all contributing costs are known.

    The cost is null for a material that is part of a cycle or contains one.
    """
    own_costs = materials.select(
        "material_id",
        cents("unit_cost").alias("own_cents"),
        F.lit(True).alias("listed"),
    )
    rolled_up_cost = coalesce_zero("own_cents") + coalesce_zero("parts_cents")
    is_complete = F.col("own_cents").isNotNull() & F.coalesce(
        "parts_complete", F.lit(True)
    )
    propagated = propagate_topologically(
        own_costs.withColumns(
            {"parts_cents": F.lit(0).cast("long"), "parts_complete": F.lit(True)}
        ),
        links,
        at="material_id",
        source="component_id",
        target="parent_id",
        send={
            "parts_cents": edge_col("quantity") * rolled_up_cost,
            "parts_complete": is_complete,
        },
        combine={"parts_cents": F.sum, "parts_complete": F.bool_and},
    )
    is_resolved = F.col("settled")
    return propagated.where("listed").select(
        "material_id",
        F.when(is_resolved, rolled_up_cost).alias("rolled_cents"),
        (is_resolved & is_complete).alias("complete"),
    )


def find_bom_cycles(links: DataFrame) -> DataFrame:
    """Return the materials that are part of a cycle, with that cycle's ``loop_id`` and ``loop_size``."""
    return loop_members(as_nodes(links, "component_id", "parent_id")).withColumnRenamed(
        "id", "material_id"
    )


def compute_low_level_codes(links: DataFrame, materials: DataFrame) -> DataFrame:
    """Compute the deepest level at which each material is used, and flag cycle members with ``on_loop``."""
    cycles = find_bom_cycles(links)
    propagated = propagate_topologically(
        materials.select(
            "material_id",
            F.lit(0).cast("long").alias("low_level_code"),
            F.lit(True).alias("listed"),
        ),
        _exclude_parent_links(links, cycles),
        at="material_id",
        source="parent_id",
        target="component_id",
        send={"low_level_code": coalesce_zero("low_level_code") + 1},
        combine={"low_level_code": F.max},
    )
    cycle_flags = cycles.select("material_id", F.lit(True).alias("on_loop"))
    flagged = (
        propagated.where("listed")
        .join(cycle_flags, "material_id", "left")
        .fillna(False, ["on_loop"])
    )
    return flagged.select("material_id", "low_level_code", "on_loop")


def compute_net_requirements(links: DataFrame, materials: DataFrame) -> DataFrame:
    """Compute gross and net requirements at every level. Stock is netted against all parents' combined demand."""
    demand = F.greatest("demand", F.lit(0))
    stock = F.greatest("stock", F.lit(0))
    net_quantity = F.greatest(
        coalesce_zero("gross_quantity") - coalesce_zero("stock"), F.lit(0)
    )
    propagated = propagate_topologically(
        materials.select(
            "material_id", demand.alias("gross_quantity"), stock.alias("stock")
        ),
        _exclude_parent_links(links, find_bom_cycles(links)),
        at="material_id",
        source="parent_id",
        target="component_id",
        send={"gross_quantity": edge_col("quantity") * net_quantity},
        combine={"gross_quantity": F.sum},
    )
    return propagated.where(F.col("gross_quantity") > 0).select(
        "material_id", "gross_quantity", net_quantity.alias("net_quantity")
    )


def compute_phase_out_impact(links: DataFrame, materials: DataFrame) -> DataFrame:
    """For each material a product needs, return the count and stock value of the others its phase-out would strand.

    A material is stranded when no product needs it any more. ``depends_on`` is the immediate dominator: the
    nearest material whose phase-out would strand this one. Cycles are allowed.
    """
    stock_value = F.greatest("stock", F.lit(0)).cast("decimal(19,0)") * F.greatest(
        cents("unit_cost"), F.lit(0)
    )
    inventory = materials.select(
        F.col("material_id").alias("id"), "material_id", stock_value.alias("value")
    )
    descendant_value = F.when(F.col("material_id") != F.col("id"), F.col("value"))
    tree = dominator_tree(
        as_nodes(links, "component_id", "parent_id"),
        _select_product_ids(materials).toDF("id"),
    )
    stranded_aggs = (F.count("*") - 1).alias("stranded_materials"), sum_or_zero(
        descendant_value
    ).cast("long").alias("stranded_cents")
    return aggregate_subtrees(tree, inventory, *stranded_aggs).select(
        F.col("id").alias("material_id"),
        "stranded_materials",
        "stranded_cents",
        F.col("parentid").alias("depends_on"),
    )


def _select_product_ids(materials: DataFrame) -> DataFrame:
    return materials.where(F.col("kind") == "product").select(
        F.col("material_id").alias("product_id")
    )


def _aggregate_links_by_day(bom_links: DataFrame, dates: Sequence[date]) -> DataFrame:
    lines = (
        filter_valid_bom_lines(bom_links)
        .withColumn("day", F.explode(F.lit(list(dates))))
        .where(is_valid_on(F.col("day")))
    )
    return materialize_if_needed(
        lines.groupBy("day", "parent_id", "component_id").agg(
            F.sum("quantity").alias("quantity")
        )
    )


def _exclude_parent_links(links: DataFrame, materials: DataFrame) -> DataFrame:
    parents = materials.select(F.col("material_id").alias("parent_id"))
    return skew_join(links, parents, "parent_id", "left_anti")


def _explode(
    links: DataFrame, products: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Explode the BOM of ``products``, grouped by the ``per`` columns, which must exist in both inputs."""

    def build_node_key(column: str) -> Column:
        return F.struct(F.col(column).alias("component_id"), *per)

    edges = links.select(
        build_node_key("parent_id").alias("parent"),
        build_node_key("component_id").alias("part"),
        "quantity",
    )
    start = products.select("product_id", build_node_key("product_id").alias("part"))

    @cache
    def raise_if_cyclic() -> None:
        propagated = propagate_topologically(
            start, edges, at="part", source="part", target="parent", send={}, combine={}
        )
        if (
            product_id := propagated.where(~F.col("settled"))
            .agg(F.min("product_id"))
            .first()[0]
        ) is not None:
            raise LoopError(
                f"The bill of materials of product {product_id} runs in a loop."
            )

    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    try:
        requirements = spread(
            start.withColumns(
                {"total_quantity": one, "min_level": zero, "max_level": zero}
            ),
            edges,
            at="part",
            source="parent",
            advance={
                "part": edge_col("part"),
                "total_quantity": F.col("total_quantity") * edge_col("quantity"),
                "min_level": F.col("min_level") + 1,
                "max_level": F.col("max_level") + 1,
            },
            combine={"total_quantity": F.sum, "min_level": F.min, "max_level": F.max},
            on_level=lambda level: (
                raise_if_cyclic() if level >= UNUSUAL_DEPTH else None
            ),
        )
    except ArithmeticException:
        # Quantities multiplied around a cycle can overflow before the traversal reaches UNUSUAL_DEPTH.
        raise_if_cyclic()
        raise
    components = requirements.where(F.col("min_level") > 0)
    return components.select(
        "product_id", "part.*", "total_quantity", "min_level", "max_level"
    )
