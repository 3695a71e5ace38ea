"""Brute-force reference implementations of the bill of materials (BOM) and unit genealogy reports."""

from collections import Counter, defaultdict
from datetime import date
from functools import cache
from itertools import combinations

from tests.brute_force.tables import group_by_key

DAY = date(2025, 7, 1)


def bom_indented(tables):
    links = _links(tables, DAY)
    names = {row.material_id: row.name for row in tables.materials}
    for product in _get_product_ids(tables):
        for line_number, (level, part, quantity, extended_quantity) in enumerate(
            _explode_bom(links, product), 1
        ):
            yield product, line_number, level, part, names.get(
                part
            ), quantity, extended_quantity


def bom_where_used(tables):
    links = _links(tables, DAY)
    for part, assemblies in group_by_key(
        (part, parent)
        for parent in links
        for part in _find_reachable_parts(links, parent)
    ).items():
        yield part, sum(part in links[assembly] for assembly in assemblies), len(
            assemblies
        ), len(_get_product_ids(tables).intersection(assemblies))


def bom_phase_out_impact(tables):
    links = _links(tables, DAY)
    stock_value = {
        row.material_id: max(row.stock or 0, 0) * max(row.unit_cost or 0, 0)
        for row in tables.materials
    }

    def find_required_parts(excluded_part):
        visited, frontier = set(), set(_get_product_ids(tables))
        while frontier := frontier - visited - {excluded_part}:
            visited |= frontier
            frontier = {part for parent in frontier for part in links.get(parent, ())}
        return visited

    required_parts = find_required_parts(None)
    obsolete_by_part = {
        part: required_parts - find_required_parts(part) - {part}
        for part in required_parts
    }
    dominators = group_by_key(
        (component, (len(obsolete_parts), part))
        for part, obsolete_parts in obsolete_by_part.items()
        for component in obsolete_parts
    )
    for part, obsolete_parts in obsolete_by_part.items():
        yield part, len(obsolete_parts), sum(
            stock_value.get(component, 0) for component in obsolete_parts
        ), min(dominators[part], default=[None])[-1]


def bom_low_level_codes(tables):
    links = _links(tables, DAY)
    where_used = _get_acyclic_where_used(tables)

    @cache
    def compute_low_level_code(part):
        return max(
            (1 + compute_low_level_code(parent) for parent, _ in where_used[part]),
            default=0,
        )

    return [
        (part, compute_low_level_code(part), part in _find_reachable_parts(links, part))
        for part, *_ in tables.materials
    ]


def bom_net_requirements(tables):
    where_used = _get_acyclic_where_used(tables)
    demand = {row.material_id: max(row.demand or 0, 0) for row in tables.materials}
    stock = {row.material_id: max(row.stock or 0, 0) for row in tables.materials}

    @cache
    def compute_gross(part):
        return demand.get(part, 0) + sum(
            quantity * compute_net(parent) for parent, quantity in where_used[part]
        )

    def compute_net(part):
        return max(compute_gross(part) - stock.get(part, 0), 0)

    return [
        (part, compute_gross(part), compute_net(part))
        for part in {*demand, *where_used}
        if compute_gross(part)
    ]


def bom_date_comparison(tables):
    for product in _get_product_ids(tables):
        old, new = Counter(), Counter()
        for quantities, day in ((old, date(2024, 7, 1)), (new, DAY)):
            for _, part, _, extended_quantity in _explode_bom(
                _links(tables, day), product
            ):
                quantities[part] += extended_quantity
        yield from (
            (product, part, old[part], new[part])
            for part in {*old, *new}
            if old[part] != new[part]
        )


def bom_similar_products(tables):
    links = _links(tables, DAY)
    leaf_parts = {
        product: _find_reachable_parts(links, product) - set(links)
        for product in sorted(_get_product_ids(tables))
    }
    for (left, left_parts), (right, right_parts) in combinations(leaf_parts.items(), 2):
        intersection_size = len(left_parts & right_parts)
        union_size = len(left_parts | right_parts)
        if intersection_size and 5 * intersection_size >= 3 * union_size:
            yield left, right, len(left_parts), len(
                right_parts
            ), intersection_size, intersection_size / union_size


def genealogy_versus_bom(tables):
    children = group_by_key(
        (unit.parent_unit_id, unit) for unit in set(tables.built_units)
    )
    for unit in set(tables.built_units):
        if unit.material_id is not None and unit.built_on:
            as_designed = _links(tables, unit.built_on).get(unit.material_id, Counter())
            as_built = Counter()
            for child in children[unit.unit_id]:
                as_built[child.material_id] += max(child.quantity or 0, 0)
            for part in {*as_designed, *as_built} - {None}:
                if as_designed[part] != as_built[part]:
                    yield unit.unit_id, part, as_designed[part], as_built[part]


def genealogy_configurations(tables):
    children = group_by_key(
        (unit.parent_unit_id, unit) for unit in set(tables.built_units)
    )

    def serialize_subtree(unit):
        parts = sorted(
            f"{child.quantity}x{serialize_subtree(child)}"
            for child in children[unit.unit_id]
        )
        return f"{unit.material_id}({','.join(parts)})"

    for configuration, end_items in group_by_key(
        (serialize_subtree(item), item) for item in children[None]
    ).items():
        yield from (
            (
                item.unit_id,
                item.material_id,
                configuration.count("("),
                min(end_items).unit_id,
                len(end_items),
            )
            for item in end_items
        )


def _get_product_ids(tables):
    return {row.material_id for row in tables.materials if row.kind == "product"}


def _links(tables, day):
    links = defaultdict(Counter)
    for _, parent, part, quantity, valid_from, valid_to in tables.bom_links:
        if (
            part is not None
            and (quantity or 0) > 0
            and (valid_from or date.min) <= day < (valid_to or date.max)
        ):
            links[parent][part] += quantity
    return dict(links)


def _explode_bom(links, parent, level=1, parent_quantity=1):
    for part, quantity in sorted(links.get(parent, {}).items()):
        yield level, part, quantity, parent_quantity * quantity
        yield from _explode_bom(links, part, level + 1, parent_quantity * quantity)


def _find_reachable_parts(links, start):
    visited, frontier = set(), {start}
    while (
        frontier := {part for parent in frontier for part in links.get(parent, ())}
        - visited
    ):
        visited |= frontier
    return visited


def _get_acyclic_where_used(tables):
    links = _links(tables, DAY)
    acyclic_parents = [
        parent for parent in links if parent not in _find_reachable_parts(links, parent)
    ]
    return group_by_key(
        (part, (parent, quantity))
        for parent in acyclic_parents
        for part, quantity in links[parent].items()
    )
