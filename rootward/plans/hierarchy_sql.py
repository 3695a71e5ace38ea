"""Reference SQL for the reports in ``plans.hierarchy``."""

from rootward.plans.inputs_sql import LINEAGE_CTE, PATHS_CTE, TREE_CTE, paths_cte, query

_PATH_COLUMNS = (
    "id, name, array_to_string(hierarchy, '/') AS path, len(hierarchy) AS depth"
)

DESCENDANTS = """
    WITH RECURSIVE below AS (
        SELECT * FROM costcenter_raw WHERE id = 'G0020'
        UNION ALL
        SELECT child.* FROM below JOIN costcenter_raw child ON child.parentid = below.id
    )
    SELECT * EXCLUDE (parentid) FROM below
"""

BUILD_PATHS = MATERIALIZE_PATHS = query(
    PATHS_CTE, f" SELECT {_PATH_COLUMNS} FROM paths"
)

BUILD_PATHS_FROM_ANCHORS = query(
    paths_cte("costcenter_raw", starts="id IN ('G0020', 'G0021', 'G0050')"),
    f" SELECT hierarchy[1] AS anchor_id, {_PATH_COLUMNS} FROM paths",
)

MAX_DEPTH = query(PATHS_CTE, " SELECT max(len(hierarchy)) AS max_depth FROM paths")

FIND_NODES = query(
    PATHS_CTE,
    " SELECT id, name, array_to_string(hierarchy, '/') AS path FROM paths WHERE name = 'Compressed Air'",
)

ANCESTORS = query(
    PATHS_CTE,
    LINEAGE_CTE,
    " SELECT id, name, ancestor_id, level FROM lineage WHERE name = 'Compressed Air'",
)

CLOSURE = query(
    PATHS_CTE, LINEAGE_CTE, " SELECT id, name, ancestor_id, distance FROM lineage"
)

SUBTREE_INCLUSIVE = query(
    PATHS_CTE, LINEAGE_CTE, " SELECT id, name FROM lineage WHERE ancestor_id = 'G0020'"
)

SUBTREE_STRICT = SUBTREE_INCLUSIVE + " AND distance > 0"

PATH_JSON_ROUNDTRIP = query(
    PATHS_CTE,
    """
    SELECT id, to_json(hierarchy)::VARCHAR AS hierarchy_json,
           array_to_string(hierarchy, '/') AS path, len(hierarchy) AS depth
    FROM paths
    """,
)

NODE_PROFILE = query(
    TREE_CTE,
    LINEAGE_CTE,
    """
    SELECT ancestor_id AS id, hierarchy[1] AS root_id, level AS depth,
           count(*) FILTER (distance = 1) AS children,
           count(*) FILTER (distance > 0) AS descendants,
           count(*) FILTER (NOT EXISTS (SELECT 1 FROM kept WHERE kept.parentid = lineage.id)) AS leaves,
           max(distance) AS height
    FROM lineage GROUP BY 1, 2, 3
    """,
)

# NULL sorts after every id, so appending it to a path orders the node's right bound after all its descendants.
NESTED_SET_NUMBERS = query(
    TREE_CTE,
    """
    visits AS (
        SELECT id, len(hierarchy) AS depth, row_number() OVER (ORDER BY moment) AS tick
        FROM (SELECT *, unnest([hierarchy, list_append(hierarchy, NULL)]) AS moment FROM paths)
    )""",
    " SELECT id, min(tick) AS lft, max(tick) AS rgt, depth FROM visits GROUP BY id, depth",
)
