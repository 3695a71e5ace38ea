"""Reference SQL for the reports in ``plans.costs``."""

from rootward.plans.inputs_sql import (
    CHARGES_CTE,
    CURRENT_PLANS_CTE,
    LINEAGE_CTE,
    PATHS_CTE,
    POSTINGS_CTE,
    TREE_CTE,
    query,
)

_FROM_DIVISION_DESCENDANTS = "FROM charges WHERE ancestor_id = 'G0020' AND distance > 0"

FACTS_UNDER = query(
    PATHS_CTE,
    CHARGES_CTE,
    f" SELECT id, date, cents AS amount_cents, costcenterid, description {_FROM_DIVISION_DESCENDANTS}",
)

TOTAL_STRICT = query(
    PATHS_CTE,
    CHARGES_CTE,
    f" SELECT sum(cents)::BIGINT AS total_cents {_FROM_DIVISION_DESCENDANTS}",
)

ROLLUP_ALL = query(
    PATHS_CTE,
    CHARGES_CTE,
    " SELECT ancestor_id, sum(cents)::BIGINT AS total_cents FROM charges GROUP BY ancestor_id",
)

TOTAL_INCLUSIVE = ROLLUP_ALL + " HAVING ancestor_id = 'G0020'"

SUBTREE_COST_REPORT = query(
    PATHS_CTE,
    CHARGES_CTE,
    " sizes AS (SELECT ancestor_id, count(*) AS members FROM lineage GROUP BY ancestor_id)",
    """
    SELECT ancestor_id AS id, members, count(distance) AS postings,
           (sum(cents) FILTER (distance = 0))::BIGINT AS own_cents,
           (sum(cents) FILTER (distance > 0))::BIGINT AS strict_cents,
           sum(cents)::BIGINT AS inclusive_cents
    FROM sizes LEFT JOIN charges USING (ancestor_id) GROUP BY ancestor_id, members
    """,
)

ROLLUP_COUNT_ONCE = query(
    POSTINGS_CTE,
    """
    covers AS (
        SELECT id AS ancestor_id, id AS costcenterid FROM costcenter_raw
        UNION
        SELECT ancestor_id, child.id FROM covers JOIN costcenter_raw child ON child.parentid = costcenterid
    )""",
    """
    SELECT ancestor_id, count(DISTINCT costcenterid) AS costcenters, count(*) AS postings,
           sum(cents)::BIGINT AS total_cents
    FROM covers JOIN postings USING (costcenterid) GROUP BY ancestor_id
    """,
)

ROLLUP_MONTHLY = query(
    PATHS_CTE,
    CHARGES_CTE,
    """
    months AS (
        SELECT ancestor_id, date_trunc('month', date)::DATE AS month, sum(coalesce(cents, 0))::BIGINT AS cents
        FROM charges WHERE date IS NOT NULL GROUP BY ALL
    )""",
    """
    SELECT this.ancestor_id, this.month, this.cents AS total_cents,
           (sum(this.cents) OVER (PARTITION BY this.ancestor_id, year(this.month) ORDER BY this.month))::BIGINT
               AS ytd_cents,
           earlier.cents AS prior_year_cents
    FROM months this LEFT JOIN months earlier
      ON earlier.ancestor_id = this.ancestor_id AND earlier.month = this.month - INTERVAL 1 YEAR
    """,
)

PLAN_VERSUS_ACTUAL = query(
    PATHS_CTE,
    CHARGES_CTE,
    CURRENT_PLANS_CTE,
    """
    planned AS (
        SELECT ancestor_id, year, sum(cents)::BIGINT AS plan_cents
        FROM current_plans JOIN lineage ON lineage.id = costcenterid GROUP BY ALL
    ),
    spent AS (
        SELECT ancestor_id, year(date) AS year, sum(cents)::BIGINT AS actual_cents
        FROM charges WHERE date IS NOT NULL GROUP BY ALL
    )""",
    """
    SELECT *, coalesce(actual_cents, 0) - coalesce(plan_cents, 0) AS variance_cents
    FROM planned FULL JOIN spent USING (ancestor_id, year)
    """,
)

BATCH_SUBTREE_TOTALS = query(
    PATHS_CTE,
    CHARGES_CTE,
    """
    days AS (
        SELECT ancestor_id, date, distance > 0 AS below, count(*) AS postings, sum(cents) AS cents
        FROM charges GROUP BY ALL
    )""",
    """
    SELECT request_id, coalesce(sum(postings) FILTER (counts), 0)::BIGINT AS postings,
           (sum(cents) FILTER (counts))::BIGINT AS total_cents
    FROM (
        SELECT *, (include_self OR below) AND (date_from IS NULL OR date >= date_from)
                  AND (date_to IS NULL OR date <= date_to) AS counts
        FROM report_requests LEFT JOIN days ON ancestor_id = costcenterid
    )
    GROUP BY request_id
    """,
)

READER_SCOPE_TOTALS = query(
    TREE_CTE,
    LINEAGE_CTE,
    POSTINGS_CTE,
    """
    own AS (SELECT costcenterid AS id, count(*) AS postings, sum(cents) AS cents FROM postings GROUP BY 1),
    readers AS (SELECT employee_id, count(*) AS requests FROM report_requests GROUP BY employee_id),
    covered AS (
        SELECT DISTINCT employee_id, id FROM report_requests JOIN lineage ON ancestor_id = costcenterid
        WHERE include_self OR distance > 0
    )""",
    """
    SELECT employee_id, requests, count(id) AS costcenters, coalesce(sum(postings), 0)::BIGINT AS postings,
           sum(cents)::BIGINT AS total_cents
    FROM readers LEFT JOIN covered USING (employee_id) LEFT JOIN own USING (id) GROUP BY employee_id, requests
    """,
)
