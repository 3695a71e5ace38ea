"""Reference SQL for the reports in ``plans.org``."""

from rootward.plans.inputs_sql import CHARGES_CTE, LINEAGE_CTE, TREE_CTE, cents, query

# Pair each employee with themselves and every manager above them, stopping at the end of the chain or at a cycle.
_MANAGER_CHAIN_CTE = """
    ascent AS (
        SELECT employee_id, employee_id AS reached, manager_id AS next, [employee_id] AS chain FROM employees
        UNION ALL
        SELECT ascent.employee_id, next, manager_id, list_prepend(next, chain)
        FROM ascent JOIN employees ON employees.employee_id = next WHERE NOT list_contains(chain, next)
    )"""

ORG_REPORTING_CHAINS = query(
    _MANAGER_CHAIN_CTE,
    """
    SELECT employee_id,
           CASE WHEN next IS NULL THEN 'placed' WHEN list_contains(ascent.chain, next) THEN 'loop'
                ELSE 'missing_manager' END AS status,
           CASE WHEN next IS NULL THEN reached END AS top_id,
           CASE WHEN next IS NULL THEN array_to_string(ascent.chain, '/') END AS chain,
           CASE WHEN next IS NULL THEN len(ascent.chain) END AS depth
    FROM ascent QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY len(ascent.chain) DESC) = 1
    """,
)

ORG_SPAN_OF_CONTROL = query(
    _MANAGER_CHAIN_CTE,
    f"""
    staff AS (
        SELECT employee_id, coalesce({cents("salary")}, 0) AS pay FROM employees
        WHERE left_on IS NULL AND employee_id IN (SELECT employee_id FROM ascent WHERE next IS NULL)
    ),
    teams AS (SELECT * FROM ascent JOIN staff USING (employee_id) WHERE reached IN (SELECT employee_id FROM staff)),
    acting AS (
        SELECT employee_id, arg_min(reached, len(chain)) FILTER (len(chain) > 1) AS acting_manager_id
        FROM teams GROUP BY employee_id
    )""",
    """
    SELECT head.employee_id, head.acting_manager_id,
           count(*) FILTER (member.acting_manager_id = head.employee_id) AS direct_reports,
           count(*) - 1 AS all_reports, sum(pay)::BIGINT AS payroll_cents
    FROM acting head JOIN teams ON reached = head.employee_id
    JOIN acting member ON member.employee_id = teams.employee_id GROUP BY 1, 2
    """,
)

ORG_INHERITED_COSTCENTER = query(
    _MANAGER_CHAIN_CTE,
    """
    nearest AS (
        SELECT ascent.employee_id, costcenterid, reached AS source_id, len(chain) - 1 AS distance
        FROM ascent JOIN employees ON employees.employee_id = reached WHERE costcenterid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ascent.employee_id ORDER BY len(chain)) = 1
    )""",
    " SELECT * FROM (SELECT employee_id FROM employees) LEFT JOIN nearest USING (employee_id)",
)

ORG_COMMON_COSTCENTER = query(
    TREE_CTE,
    LINEAGE_CTE,
    """
    placed AS (SELECT * FROM employees WHERE costcenterid IN (SELECT id FROM paths)),
    pairs AS (
        SELECT worker.employee_id, worker.costcenterid AS own, manager.costcenterid AS other
        FROM placed worker JOIN placed manager ON manager.employee_id = worker.manager_id
    ),
    lowest AS (
        SELECT employee_id, up.ancestor_id AS common_id, up.distance AS steps_up, down.distance AS steps_down
        FROM pairs JOIN lineage up ON up.id = own
        JOIN lineage down ON down.id = other AND down.ancestor_id = up.ancestor_id
        QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY up.distance) = 1
    )""",
    " SELECT * FROM (SELECT employee_id FROM pairs) LEFT JOIN lowest USING (employee_id)",
)

COST_PER_HEAD = query(
    TREE_CTE,
    CHARGES_CTE,
    f"""
    staffing AS (
        SELECT ancestor_id, count(employee_id) AS heads, coalesce(sum({cents("salary")}), 0)::BIGINT AS payroll_cents
        FROM lineage LEFT JOIN employees ON costcenterid = lineage.id AND left_on IS NULL GROUP BY ancestor_id
    )""",
    """
    SELECT ancestor_id AS id, heads, payroll_cents,
           coalesce(sum(cents) FILTER (year(date) = 2025), 0)::BIGINT AS cost_cents,
           cost_cents / nullif(heads, 0) AS cents_per_head
    FROM staffing LEFT JOIN charges USING (ancestor_id) GROUP BY ancestor_id, heads, payroll_cents
    """,
)
