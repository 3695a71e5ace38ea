"""Common table expressions (CTEs) shared by the reports' reference SQL."""


def query(*parts: str) -> str:
    """Join common table expressions and a final SELECT into one statement."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",".join(ctes) + select


def paths_cte(
    nodes_table: str, name: str = "paths", starts: str = "parentid IS NULL"
) -> str:
    """Return a recursive CTE that builds all paths from an adjacency list."""
    return f"""
    {name} AS (
        SELECT id, name, [id] AS hierarchy FROM {nodes_table} WHERE id IS NOT NULL AND {starts}
        UNION ALL
        SELECT child.id, child.name, list_append(above.hierarchy, child.id)
        FROM {name} above JOIN {nodes_table} child ON child.parentid = above.id AND child.id IS NOT NULL
    )"""


def deduplicate_nodes_cte(nodes_table: str, name: str = "kept") -> str:
    """Return a CTE that deduplicates nodes by id, keeping the first row ordered by parent id, then name."""
    return f"""
    {name} AS (
        SELECT id, name, parentid FROM {nodes_table} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY parentid NULLS LAST, name NULLS LAST) = 1
    )"""


def cents(amount_expr: str) -> str:
    """Return a SQL expression that converts a decimal amount to integer cents."""
    return f"({amount_expr}::DECIMAL(38, 2) * 100)::BIGINT"


PATHS_CTE = paths_cte("costcenter_raw")
DEDUPED_NODES_CTE = deduplicate_nodes_cte("costcenter_raw")
TREE_CTE = f"{DEDUPED_NODES_CTE}, {paths_cte('kept')}"

POSTINGS_CTE = f"""
    postings AS (SELECT *, {cents("amount")} AS cents FROM costs_raw)"""

LINEAGE_CTE = """
    lineage AS (
        SELECT *, len(hierarchy) - level AS distance
        FROM (SELECT *, unnest(hierarchy) AS ancestor_id, generate_subscripts(hierarchy, 1) AS level FROM paths)
    )"""

# Explode each posting into one row per id on each path that ends at its cost center.
CHARGES_CTE = f"""{POSTINGS_CTE}, {LINEAGE_CTE},
    charges AS (
        SELECT postings.*, hierarchy, ancestor_id, level, distance
        FROM postings JOIN lineage ON lineage.id = costcenterid
    )"""

LATEST_CHANGES_CTE = """
    latest AS (
        SELECT * FROM costcenter_changes
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_on DESC, change_id DESC) = 1
    )"""

CURRENT_PLANS_CTE = f"""
    current_plans AS (
        SELECT costcenterid, plan_year::BIGINT AS year, {cents("amount")} AS cents
        FROM cost_plans WHERE plan_year IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY costcenterid, plan_year ORDER BY plan_id DESC) = 1
    )"""

EXPORTED_NODES_CTE = r"""
    node_lines AS (
        SELECT file_name, string_split(regexp_replace(line, '\r$', ''), ',') AS fields
        FROM costcenter_csv WHERE line_no > 1
    ),
    exported AS (
        SELECT nullif(fields[1], '') AS id, nullif(fields[2], '') AS name, nullif(fields[3], '') AS parentid
        FROM node_lines WHERE file_name NOT IN (SELECT file_name FROM node_lines WHERE len(fields) <> 3)
    )"""
