"""Reference DuckDB SQL for the reports that rebuild the stored hierarchy."""

from rootward.plans.inputs_sql import (
    CHARGES_CTE,
    DEDUPED_NODES_CTE,
    LATEST_CHANGES_CTE,
    PATHS_CTE,
    POSTINGS_CTE,
    paths_cte,
    query,
)

PUBLISH_HIERARCHY_RELEASE = query(
    DEDUPED_NODES_CTE,
    LATEST_CHANGES_CTE,
    """
    reorganised AS (
        SELECT id, name, parentid FROM kept ANTI JOIN latest USING (id)
        UNION ALL SELECT id, name, parentid FROM latest WHERE NOT deleted
    )""",
    paths_cte("kept", "first_paths"),
    paths_cte("reorganised", "second_paths"),
    POSTINGS_CTE,
    """
    released AS (SELECT 'stopped' AS moment, * FROM first_paths UNION ALL SELECT 'resumed', * FROM second_paths),
    totals AS (
        SELECT moment, id, sum(cents)::BIGINT AS total_cents
        FROM (SELECT moment, unnest(hierarchy) AS id, cents FROM released JOIN postings ON costcenterid = released.id)
        GROUP BY moment, id
    )""",
    """
    SELECT moment, id, array_to_string(hierarchy, '/') AS path,
           array_to_string(hierarchy, '/')
               || repeat('/', max(len(hierarchy)) OVER (PARTITION BY moment) - len(hierarchy)) AS levels,
           total_cents
    FROM released LEFT JOIN totals USING (moment, id)
    """,
)

REBUILD_FROM_SQL = query(
    PATHS_CTE,
    CHARGES_CTE,
    " totals AS (SELECT ancestor_id AS id, sum(cents)::BIGINT AS total_cents FROM charges GROUP BY ancestor_id)",
    """
    SELECT id, array_to_string(hierarchy, '/') || repeat('/', max(len(hierarchy)) OVER () - len(hierarchy)) AS levels,
           list_contains(hierarchy, 'G0020') AS in_subtree, total_cents
    FROM paths LEFT JOIN totals USING (id)
    """,
)
