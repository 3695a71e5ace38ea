"""Reference SQL for the reports in ``plans.changes``."""

from rootward.plans.inputs_sql import (
    EXPORTED_NODES_CTE,
    DEDUPED_NODES_CTE,
    LATEST_CHANGES_CTE,
    POSTINGS_CTE,
    deduplicate_nodes_cte,
    paths_cte,
    query,
)

_MERGED_CTE = f"""{DEDUPED_NODES_CTE}, {LATEST_CHANGES_CTE},
    merged AS (
        SELECT id, name, parentid, change_id FROM latest WHERE NOT deleted
        UNION ALL
        SELECT id, name, parentid, NULL FROM kept ANTI JOIN latest USING (id)
    )"""

_OLD_AND_NEW_PATHS_CTE = f"{_MERGED_CTE}, {paths_cte('kept', 'old_paths')}, {paths_cte('merged', 'new_paths')}"

_DAILY_STATES_CTE = f"""{DEDUPED_NODES_CTE},
    states AS (
        SELECT id, DATE '0001-01-01' - 1 AS since, true AS opening, name, parentid, false AS deleted FROM kept
        UNION ALL
        SELECT id, effective_on, false, name, parentid, deleted FROM costcenter_changes
        QUALIFY row_number() OVER (PARTITION BY id, effective_on ORDER BY change_id DESC) = 1
    )"""

MERGE_HIERARCHY_CHANGES = query(_MERGED_CTE, " SELECT * FROM merged")

REFRESH_PATHS = query(
    _OLD_AND_NEW_PATHS_CTE,
    """
    SELECT id, new_paths.name, array_to_string(new_paths.hierarchy, '/') AS path,
           CASE WHEN old_paths.hierarchy IS NULL THEN 'new'
                WHEN old_paths.hierarchy = new_paths.hierarchy THEN 'kept' ELSE 'moved' END AS state
    FROM new_paths LEFT JOIN old_paths USING (id)
    """,
)

HIERARCHY_DIFF = query(
    DEDUPED_NODES_CTE,
    EXPORTED_NODES_CTE,
    deduplicate_nodes_cte("exported", "fresh"),
    """
    SELECT coalesce(kept.id, fresh.id) AS id,
           CASE WHEN kept.id IS NULL THEN 'added' WHEN fresh.id IS NULL THEN 'removed'
                WHEN kept.name IS NOT DISTINCT FROM fresh.name THEN 'moved'
                WHEN kept.parentid IS NOT DISTINCT FROM fresh.parentid THEN 'renamed'
                ELSE 'moved_and_renamed' END AS change,
           kept.name AS old_name, fresh.name AS new_name,
           kept.parentid AS old_parentid, fresh.parentid AS new_parentid
    FROM kept FULL JOIN fresh ON kept.id = fresh.id
    WHERE kept.id IS DISTINCT FROM fresh.id OR kept.name IS DISTINCT FROM fresh.name
       OR kept.parentid IS DISTINCT FROM fresh.parentid
    """,
)

HIERARCHY_HISTORY = query(
    _DAILY_STATES_CTE,
    """
    turns AS (
        SELECT *, CASE WHEN NOT deleted THEN [name, parentid] END AS state FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY since)
    )""",
    """
    SELECT id, CASE WHEN NOT opening THEN since END AS valid_from,
           lead(since) OVER (PARTITION BY id ORDER BY since) AS valid_to, name, parentid
    FROM turns QUALIFY NOT deleted
    """,
)

PATHS_AS_OF = query(
    _DAILY_STATES_CTE,
    """
    that_day AS (
        SELECT * FROM states WHERE since <= DATE '2024-12-31'
        QUALIFY since = max(since) OVER (PARTITION BY id) AND NOT deleted
    )""",
    paths_cte("that_day"),
    " SELECT id, name, array_to_string(hierarchy, '/') AS path FROM paths",
)

ROLLUP_AS_POSTED = query(
    _DAILY_STATES_CTE,
    POSTINGS_CTE,
    """
    periods AS (SELECT *, lead(since, 1, DATE 'infinity') OVER (PARTITION BY id ORDER BY since) AS until FROM states),
    ascent AS (
        SELECT date, cents, []::VARCHAR[] AS passed, costcenterid AS next FROM postings
        UNION ALL
        SELECT date, cents, list_append(passed, id), parentid
        FROM ascent JOIN periods ON id = next AND since <= date AND date < until
        WHERE NOT deleted AND NOT list_contains(passed, id)
    )""",
    """
    SELECT ancestor_id, count(*) AS postings, sum(cents)::BIGINT AS total_cents
    FROM (SELECT unnest(passed) AS ancestor_id, cents FROM ascent WHERE next IS NULL) GROUP BY ancestor_id
    """,
)

REORG_COST_IMPACT = query(
    _OLD_AND_NEW_PATHS_CTE,
    POSTINGS_CTE,
    """
    restated AS (
        SELECT unnest(hierarchy) AS id, cents AS old_cents, 0 AS new_cents
        FROM postings JOIN old_paths ON old_paths.id = costcenterid
        UNION ALL
        SELECT unnest(hierarchy), 0, cents FROM postings JOIN new_paths ON new_paths.id = costcenterid
    )""",
    """
    SELECT id, coalesce(sum(old_cents), 0)::BIGINT AS before_cents, coalesce(sum(new_cents), 0)::BIGINT AS after_cents,
           after_cents - before_cents AS shift_cents
    FROM restated GROUP BY id HAVING shift_cents <> 0
    """,
)
