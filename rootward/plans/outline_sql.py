"""Reference DuckDB SQL for the outline reports.

Outline order only changes the storage layout, so four of the reports reuse the queries of their non-outline equivalents.
"""

from rootward.plans.costs_sql import FACTS_UNDER, ROLLUP_ALL
from rootward.plans.hierarchy_sql import SUBTREE_INCLUSIVE
from rootward.plans.inputs_sql import CHARGES_CTE, PATHS_CTE, POSTINGS_CTE, query

POSITIONS_CTE = """
    positions AS (
        SELECT hierarchy, row_number() OVER (ORDER BY hierarchy) AS position,
               count(costcenterid) AS own_entries, coalesce(sum(cents), 0) AS own_cents
        FROM paths LEFT JOIN postings ON costcenterid = paths.id GROUP BY hierarchy
    ),
    below AS (
        SELECT hierarchy[1:level] AS top, max(position) AS last_position,
               sum(own_entries)::BIGINT AS entries, sum(own_cents)::BIGINT AS total_cents
        FROM (SELECT *, generate_subscripts(hierarchy, 1) AS level FROM positions) GROUP BY top
    )"""

RUNNING_TOTALS = """
    SELECT position, array_to_string(hierarchy, '/') AS path, last_position,
           (sum(own_entries) OVER (ORDER BY position) - own_entries)::BIGINT AS entries_before,
           (sum(own_cents) OVER (ORDER BY position) - own_cents)::BIGINT AS cents_before, entries, total_cents
    FROM positions JOIN below ON top = hierarchy
    """

STORE_COSTS_IN_OUTLINE_ORDER = query(
    PATHS_CTE, POSTINGS_CTE, POSITIONS_CTE, RUNNING_TOTALS
)

OUTLINE_TOTALS = query(
    PATHS_CTE,
    CHARGES_CTE,
    """
    SELECT count(*) AS postings, sum(cents)::BIGINT AS total_cents, false AS include_self
    FROM charges WHERE ancestor_id = 'G0020' AND distance > 0
    UNION ALL SELECT count(*), sum(cents)::BIGINT, true FROM charges WHERE ancestor_id = 'G0020'
    """,
)

OUTLINE_SUBTREE = SUBTREE_INCLUSIVE
OUTLINE_FACTS_UNDER = FACTS_UNDER
OUTLINE_ROLLUP = ROLLUP_ALL
OUTLINE_FROM_SQL = FACTS_UNDER
