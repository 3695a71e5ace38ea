"""Reference SQL for the ``plans.estimates`` reports expressible in SQL, plus exact baselines for the sketches."""

from rootward.plans.inputs_sql import CHARGES_CTE, PATHS_CTE, TREE_CTE, query

_MONTHLY_TOTALS_CTE = f"""{TREE_CTE}, {CHARGES_CTE},
    months AS (
        SELECT ancestor_id AS id, date_trunc('month', date)::DATE AS month,
               sum(coalesce(cents, 0))::BIGINT AS total_cents
        FROM charges WHERE date IS NOT NULL GROUP BY 1, 2
    )"""

EXACT_DISTINCT_POSTINGS = query(
    PATHS_CTE,
    CHARGES_CTE,
    " SELECT ancestor_id, count(DISTINCT id) FROM charges WHERE id IS NOT NULL GROUP BY 1",
)

SORTED_AMOUNTS = query(
    TREE_CTE,
    CHARGES_CTE,
    " SELECT ancestor_id, list(cents ORDER BY cents) FROM charges WHERE cents IS NOT NULL GROUP BY 1",
)

MONTHLY_COST_OUTLIERS = query(
    _MONTHLY_TOTALS_CTE,
    """
    centred AS (
        SELECT *, median(total_cents::DOUBLE) OVER (PARTITION BY id) AS median_cents FROM months
        QUALIFY count(*) OVER (PARTITION BY id) >= 12
    )""",
    """
    SELECT *, median(abs(total_cents - median_cents)) OVER (PARTITION BY id) AS mad_cents FROM centred
    QUALIFY mad_cents > 0 AND abs(total_cents - median_cents) > 5 * mad_cents
    """,
)

# The trend shared by all months is the regression slope of cost on time, both centered on their calendar-month means.
FORECAST_SUBTREE_COSTS = query(
    _MONTHLY_TOTALS_CTE,
    """
    grid AS (SELECT DISTINCT id, unnest(range(24)) AS t FROM months WHERE year(month) IN (2024, 2025)),
    series AS (
        SELECT grid.id, t, coalesce(total_cents, 0) AS y,
               avg(t) OVER same_month AS mean_t, avg(y) OVER same_month AS mean_y
        FROM grid LEFT JOIN months ON months.id = grid.id AND date_diff('month', DATE '2024-01-01', month) = t
        WINDOW same_month AS (PARTITION BY grid.id, month(DATE '2024-01-01' + to_months(t::INT)))
    ),
    trends AS (
        SELECT id, sum((t - mean_t) * (y - mean_y)) / sum((t - mean_t) ^ 2) AS trend_cents FROM series GROUP BY id
    )""",
    """
    SELECT id, make_date(2026, t + 1, 1) AS month, trend_cents,
           mean_y + trend_cents * (t + 24 - mean_t) AS forecast_cents
    FROM series JOIN trends USING (id) WHERE t < 12
    """,
)
