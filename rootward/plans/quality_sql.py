"""Reference SQL for the reports in ``plans.quality``."""

from string import ascii_lowercase, ascii_uppercase

from rootward.plans.inputs_sql import PATHS_CTE, POSTINGS_CTE, query

_KNOWN_IDS_CTE = (
    " known AS (SELECT DISTINCT id FROM costcenter_raw WHERE id IS NOT NULL)"
)

# Transitive closure: pair each id with every parentid above it, including null when a root is reached.
_ANCESTORS_CTE = """
    above AS (
        SELECT id, parentid AS met FROM costcenter_raw WHERE id IS NOT NULL
        UNION
        SELECT above.id, parentid FROM above JOIN costcenter_raw parent ON parent.id = met
    )"""


def _loose(column: str) -> str:
    return f"translate(ltrim(trim({column}, ' '), '0'), '{ascii_lowercase}', '{ascii_uppercase}')"


VALIDATE_HIERARCHY = query(
    _KNOWN_IDS_CTE,
    """
    checked AS (
        SELECT id, count(*) AS row_count, CASE WHEN id IS NULL THEN ['null_id'] ELSE [
            CASE WHEN count(DISTINCT [name, parentid]) < count(*) THEN 'repeated_row' END,
            CASE WHEN count(DISTINCT [parentid]) > 1 THEN 'several_parents' END,
            CASE WHEN count(DISTINCT [name]) > 1 THEN 'several_names' END,
            CASE WHEN bool_or(parentid NOT IN (SELECT * FROM known)) THEN 'missing_parent' END,
            CASE WHEN bool_or(parentid = id) THEN 'own_parent' END
        ] END AS issues
        FROM costcenter_raw GROUP BY id
    )""",
    " SELECT * FROM (SELECT id, unnest(issues) AS issue, row_count FROM checked) WHERE issue IS NOT NULL",
)

LOOP_MEMBERS = query(
    _ANCESTORS_CTE,
    """
    SELECT there.id, min(there.met) AS loop_id, count(*) AS loop_size
    FROM above there JOIN above back ON back.id = there.met AND back.met = there.id GROUP BY there.id
    """,
)

UNREACHABLE_COSTCENTERS = query(
    _KNOWN_IDS_CTE,
    _ANCESTORS_CTE,
    POSTINGS_CTE,
    """
    lost AS (
        SELECT id,
               CASE WHEN bool_or(met IN (SELECT id FROM above WHERE id = met)) THEN 'loop'
                    ELSE 'missing_parent' END AS cause,
               min(met) FILTER (met NOT IN (SELECT * FROM known)) AS missing_parentid
        FROM above GROUP BY id HAVING count(met) = count(*)
    )""",
    """
    SELECT lost.*, count(costcenterid) AS postings, sum(cents)::BIGINT AS lost_cents
    FROM lost LEFT JOIN postings ON costcenterid = lost.id GROUP BY ALL
    """,
)

RECONCILE_COSTS = query(
    PATHS_CTE,
    POSTINGS_CTE,
    _KNOWN_IDS_CTE,
    " counts AS (SELECT id, count(hierarchy) AS n FROM known LEFT JOIN paths USING (id) GROUP BY id)",
    """
    SELECT date_trunc('month', date)::DATE AS month,
           CASE WHEN costcenterid IS NULL THEN 'no_costcenter' WHEN n IS NULL THEN 'unknown'
                WHEN n = 0 THEN 'unreachable' WHEN n = 1 THEN 'one_path' ELSE 'several_paths' END AS status,
           count(*) AS postings, coalesce(sum(cents), 0)::BIGINT AS posted_cents,
           coalesce(sum(cents * n), 0)::BIGINT AS counted_cents
    FROM postings LEFT JOIN counts ON counts.id = costcenterid GROUP BY ALL
    """,
)

REPEATED_POSTINGS = query(
    POSTINGS_CTE,
    """
    loaded AS (SELECT id, count(*) AS copies, sum(cents) AS cents FROM postings GROUP BY id),
    meant AS (
        SELECT id, count(*) AS variants, sum(cents) AS cents FROM (SELECT DISTINCT * FROM postings) GROUP BY id
    )""",
    """
    SELECT id, copies, variants, coalesce(loaded.cents - meant.cents, 0)::BIGINT AS surplus_cents
    FROM loaded JOIN meant USING (id) WHERE copies > 1
    """,
)

SUGGEST_ID_REPAIRS = query(
    _KNOWN_IDS_CTE,
    """
    used AS (
        SELECT 'parentid' AS source, parentid AS broken_id, count(*) AS row_count FROM costcenter_raw GROUP BY 2
        UNION ALL
        SELECT 'costcenterid', costcenterid, count(*) FROM costs_raw GROUP BY 2
    ),
    broken AS (SELECT * FROM used ANTI JOIN known ON id = broken_id WHERE broken_id IS NOT NULL)""",
    f"""
    SELECT source, broken_id, row_count, count(id) AS candidates,
           CASE WHEN count(id) = 1 THEN min(id) END AS suggested_id
    FROM broken LEFT JOIN known ON {_loose("id")} = {_loose("broken_id")} GROUP BY 1, 2, 3
    """,
)
