"""Reference SQL for the reports in ``plans.levels``."""

from rootward.plans.inputs_sql import (
    CHARGES_CTE,
    DEDUPED_NODES_CTE,
    LATEST_CHANGES_CTE,
    PATHS_CTE,
    POSTINGS_CTE,
    query,
)

_LEVEL_COUNT_EXPR = "(SELECT max(len(hierarchy)) FROM paths)"
_PADDED_LEVELS_EXPR = f"array_to_string(hierarchy, '/') || repeat('/', {_LEVEL_COUNT_EXPR} - len(hierarchy))"

MATERIALIZE_LEVELS = query(
    PATHS_CTE,
    f" SELECT id, {_LEVEL_COUNT_EXPR} AS level_count, {_PADDED_LEVELS_EXPR} AS levels, {_LEVEL_COUNT_EXPR} - len(hierarchy) AS null_cells FROM paths",
)

APPEND_LEVEL_ROWS = query(
    PATHS_CTE,
    LATEST_CHANGES_CTE,
    f"""
    extended AS (
        SELECT id, hierarchy, false AS appended FROM paths
        UNION ALL
        SELECT latest.id, list_append(hierarchy, latest.id), true
        FROM latest JOIN paths ON paths.id = latest.parentid ANTI JOIN costcenter_raw known ON known.id = latest.id
        WHERE NOT deleted AND len(hierarchy) < {_LEVEL_COUNT_EXPR}
    )""",
    f" SELECT id, {_PADDED_LEVELS_EXPR} AS levels, appended FROM extended",
)

LEVEL_LABELS = query(
    DEDUPED_NODES_CTE,
    """
    crumbs (id, label, depth, breadcrumb) AS (
        SELECT id, coalesce(name, id), 1::BIGINT, coalesce(name, id) FROM kept WHERE parentid IS NULL
        UNION ALL
        SELECT kept.id, coalesce(name, kept.id), depth + 1, breadcrumb || ' > ' || coalesce(name, kept.id)
        FROM crumbs JOIN kept ON kept.parentid = crumbs.id
    )""",
    " SELECT * FROM crumbs",
)

LEVEL_DRILLDOWN = query(
    PATHS_CTE,
    CHARGES_CTE,
    """
    SELECT array_to_string(run, '/') AS path, run[-1] AS id, len(run) AS depth, sum(cents)::BIGINT AS total_cents
    FROM (SELECT hierarchy[1:level] AS run, cents FROM charges) GROUP BY run
    """,
)

LEVEL_PERIOD_CUBE = query(
    PATHS_CTE,
    POSTINGS_CTE,
    """
    SELECT level_depth, period_depth,
           CASE WHEN level_depth >= 1 THEN hierarchy[1] END AS level1,
           CASE WHEN level_depth >= 2 THEN hierarchy[2] END AS level2,
           CASE WHEN level_depth >= 3 THEN hierarchy[3] END AS level3,
           CASE WHEN period_depth >= 1 THEN year(date) END AS year,
           CASE WHEN period_depth >= 2 THEN quarter(date) END AS quarter,
           count(*) AS postings, sum(cents)::BIGINT AS total_cents
    FROM postings JOIN paths ON paths.id = costcenterid
    JOIN range(4) levels (level_depth) ON level_depth <= len(hierarchy)
    JOIN range(3) periods (period_depth) ON date IS NOT NULL
    GROUP BY ALL
    """,
)

BI_COST_EXTRACT = query(
    PATHS_CTE,
    POSTINGS_CTE,
    """
    SELECT date_trunc('month', date)::DATE AS month, hierarchy[1] AS level1, hierarchy[2] AS level2,
           count(*) AS row_count, count(DISTINCT costcenterid) AS costcenters, sum(cents)::BIGINT AS total_cents
    FROM postings JOIN paths ON paths.id = costcenterid GROUP BY ALL
    """,
)
