"""Reference SQL for the reports in ``plans.manufacturing``."""

from rootward.plans.inputs_sql import cents, query


def _valid_on_predicate(date_expr: str) -> str:
    return f"coalesce(valid_from <= {date_expr}, true) AND coalesce({date_expr} < valid_to, true)"


def _links(name: str, as_of_date: str) -> str:
    return f"""
    {name} AS (
        SELECT parent_id, component_id, sum(quantity)::BIGINT AS quantity FROM bom_links
        WHERE component_id IS NOT NULL AND quantity > 0 AND {_valid_on_predicate(f"DATE '{as_of_date}'")} GROUP BY ALL
    )"""


def _routes_cte(name: str, links_table: str) -> str:
    """Build a recursive CTE of all paths of one or more links that start at a product."""
    return f"""
    {name} AS (
        SELECT parent_id AS product_id, component_id, [component_id] AS route, quantity, quantity AS pieces
        FROM {links_table} JOIN materials ON material_id = parent_id AND kind = 'product'
        UNION ALL
        SELECT product_id, link.component_id, list_append(route, link.component_id),
               link.quantity, pieces * link.quantity
        FROM {name} JOIN {links_table} link ON link.parent_id = {name}.component_id
    )"""


_LINKS_CTE = _links("links", "2025-07-01")

_REACHABILITY_CTE = f"""{_LINKS_CTE},
    reach AS (
        SELECT parent_id, component_id FROM links
        UNION
        SELECT reach.parent_id, links.component_id FROM reach JOIN links ON links.parent_id = reach.component_id
    ),
    looped AS (SELECT parent_id FROM reach WHERE parent_id = component_id),
    sound_links AS (SELECT * FROM links ANTI JOIN looped USING (parent_id)),
    uses AS (
        SELECT component_id AS material_id, 1::BIGINT AS level FROM sound_links
        UNION
        SELECT component_id, level + 1 FROM uses JOIN sound_links ON parent_id = material_id
    )"""

_UNITS_CTE = " units AS (SELECT DISTINCT * FROM built_units)"

# Traverse top-down from units with a null or missing parent. Units that are never reached are in or below a cycle.
_UNIT_CHAINS_CTE = f"""{_UNITS_CTE},
    chains AS (
        SELECT unit_id, parent_unit_id IS NULL AS traced, unit_id AS end_unit_id,
               material_id AS end_material_id, 1::BIGINT AS depth
        FROM units WHERE parent_unit_id IS NULL OR parent_unit_id NOT IN (SELECT unit_id FROM units)
        UNION ALL
        SELECT units.unit_id, traced, end_unit_id, end_material_id, depth + 1
        FROM chains JOIN units ON units.parent_unit_id = chains.unit_id
    )"""

BOM_EXPLOSION = query(
    _LINKS_CTE,
    _routes_cte("routes", "links"),
    """
    SELECT product_id, component_id, sum(pieces)::BIGINT AS total_quantity,
           min(len(route)) AS min_level, max(len(route)) AS max_level
    FROM routes GROUP BY ALL
    """,
)

BOM_INDENTED = query(
    _LINKS_CTE,
    _routes_cte("routes", "links"),
    """
    SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY route) AS line_no,
           len(route) AS level, component_id, name, quantity, pieces AS extended_quantity
    FROM routes LEFT JOIN materials ON material_id = component_id
    """,
)

BOM_WHERE_USED = query(
    _REACHABILITY_CTE,
    """
    SELECT component_id, count(links.quantity) AS direct_parents, count(*) AS all_parents,
           count(*) FILTER (kind = 'product') AS products
    FROM reach LEFT JOIN links USING (parent_id, component_id) LEFT JOIN materials ON material_id = parent_id
    GROUP BY component_id
    """,
)

BOM_COST_ROLLUP = query(
    _REACHABILITY_CTE,
    """
    contents AS (
        SELECT material_id, material_id AS part, 1::BIGINT AS pieces FROM materials
        WHERE material_id NOT IN (SELECT parent_id FROM reach WHERE component_id IN (SELECT * FROM looped))
        UNION ALL
        SELECT material_id, component_id, pieces * quantity FROM contents JOIN links ON parent_id = part
    )""",
    f"""
    SELECT whole.material_id, sum(pieces * coalesce({cents("parts.unit_cost")}, 0))::BIGINT AS rolled_cents,
           bool_and(parts.unit_cost IS NOT NULL) AS complete
    FROM materials whole LEFT JOIN contents ON contents.material_id = whole.material_id
    LEFT JOIN materials parts ON parts.material_id = part GROUP BY whole.material_id
    """,
)

BOM_LOOPS = query(
    _REACHABILITY_CTE,
    """
    SELECT there.parent_id AS material_id, min(there.component_id) AS loop_id, count(*) AS loop_size
    FROM reach there JOIN reach back ON back.parent_id = there.component_id AND back.component_id = there.parent_id
    GROUP BY there.parent_id
    """,
)

BOM_LOW_LEVEL_CODES = query(
    _REACHABILITY_CTE,
    """
    SELECT material_id, coalesce(max(level), 0) AS low_level_code, material_id IN (SELECT * FROM looped) AS on_loop
    FROM materials LEFT JOIN uses USING (material_id) GROUP BY material_id
    """,
)

# Each iteration recomputes all requirements from the previous one. One iteration per BOM level is enough to converge.
BOM_NET_REQUIREMENTS = query(
    _REACHABILITY_CTE,
    """
    items AS (
        SELECT material_id, greatest(coalesce(demand, 0), 0) AS demand, greatest(coalesce(stock, 0), 0) AS stock
        FROM (SELECT material_id FROM materials UNION SELECT component_id FROM links)
        LEFT JOIN materials USING (material_id)
    ),
    needs AS (
        SELECT 0 AS pass, material_id, demand AS gross, stock FROM items
        UNION ALL
        SELECT item.pass + 1, item.material_id,
               (demand + coalesce(sum(quantity * greatest(parent.gross - parent.stock, 0)), 0))::BIGINT, item.stock
        FROM needs item JOIN items USING (material_id) LEFT JOIN sound_links ON component_id = item.material_id
        LEFT JOIN needs parent ON parent.material_id = parent_id
        WHERE item.pass < (SELECT max(level) FROM uses) GROUP BY item.pass, item.material_id, demand, item.stock
    )""",
    """
    SELECT material_id, gross AS gross_quantity, greatest(gross - stock, 0) AS net_quantity
    FROM needs WHERE gross > 0 AND pass = (SELECT max(pass) FROM needs)
    """,
)

BOM_DATE_COMPARISON = query(
    _links("old_links", "2024-07-01"),
    _LINKS_CTE,
    _routes_cte("old_routes", "old_links"),
    _routes_cte("new_routes", "links"),
    """
    SELECT product_id, component_id, sum(was)::BIGINT AS old_quantity, sum(now)::BIGINT AS new_quantity
    FROM (SELECT *, pieces AS was, 0 AS now FROM old_routes UNION ALL SELECT *, 0, pieces FROM new_routes)
    GROUP BY ALL HAVING old_quantity <> new_quantity
    """,
)

# The exact counts that approx_component_counts estimates.
EXACT_COMPONENT_COUNTS = query(
    _REACHABILITY_CTE,
    """
    SELECT parent_id AS material_id, count(links.quantity) AS direct_components, count(*) AS all_components
    FROM reach LEFT JOIN links USING (parent_id, component_id) GROUP BY parent_id
    """,
)

GENEALOGY_END_UNITS = query(
    _UNIT_CHAINS_CTE,
    """
    SELECT unit_id, CASE WHEN traced THEN 'traced' WHEN NOT traced THEN 'missing_parent' ELSE 'loop' END AS status,
           CASE WHEN traced THEN end_unit_id END AS end_unit_id,
           CASE WHEN traced THEN end_material_id END AS end_material_id,
           CASE WHEN traced THEN depth END AS depth
    FROM units LEFT JOIN chains USING (unit_id)
    """,
)

GENEALOGY_RECALL = query(
    _UNIT_CHAINS_CTE,
    """
    SELECT lot, end_unit_id, count(*) AS units, count(*) FILTER (defective) AS defective_units
    FROM units JOIN chains USING (unit_id)
    WHERE traced AND lot IN (SELECT lot FROM units WHERE defective) GROUP BY ALL
    """,
)

GENEALOGY_VERSUS_BOM = query(
    _UNITS_CTE,
    f"""
    checked AS (SELECT unit_id, material_id, built_on FROM units WHERE material_id NOTNULL AND built_on NOTNULL),
    pieces AS (
        SELECT unit_id, component_id, quantity AS designed, 0 AS fitted
        FROM checked JOIN bom_links ON parent_id = material_id WHERE quantity > 0 AND {_valid_on_predicate("built_on")}
        UNION ALL
        SELECT checked.unit_id, part.material_id, 0, quantity
        FROM checked JOIN units part ON part.parent_unit_id = checked.unit_id WHERE quantity > 0
    )""",
    """
    SELECT unit_id, component_id, sum(designed)::BIGINT AS designed_quantity, sum(fitted)::BIGINT AS fitted_quantity
    FROM pieces WHERE component_id IS NOT NULL GROUP BY ALL HAVING designed_quantity <> fitted_quantity
    """,
)
