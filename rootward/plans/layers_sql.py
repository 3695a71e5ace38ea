"""Reference SQL for the reports in ``plans.layers``."""

from rootward.plans.inputs_sql import PATHS_CTE, query


def _columns(table: str, source: str, **column_types: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {position}::BIGINT AS position,
               '{data_type}' AS data_type, count(*) AS row_count, count(*) - count({column}) AS null_count
        FROM {source}"""
        for position, (column, data_type) in enumerate(column_types.items(), 1)
    )


_COST_COLUMN_TYPES = {
    "id": "string",
    "date": "date",
    "amount": "decimal(18,2)",
    "costcenterid": "string",
}

DESCRIBE_TABLES = query(
    PATHS_CTE,
    " levels AS (SELECT unnest(generate_series(1, coalesce(max(len(hierarchy)), 1))) AS level FROM paths)",
    f"""
    {_columns("costcenter_raw", "costcenter_raw", id="string", name="string", parentid="string")}
    UNION ALL {_columns("cost", "costs_raw", **_COST_COLUMN_TYPES, description="string")}
    UNION ALL {_columns("costcenter", "paths", id="string", name="string", hierarchy="array<string>")}
    UNION ALL {_columns("bi_hi", "paths", id="string")}
    UNION ALL
    SELECT 'bi_hi', 'level' || level, level + 1, 'string',
           (SELECT count(*) FROM paths), (SELECT count(*) FROM paths WHERE len(hierarchy) < level)
    FROM levels
    """,
)

TEARDOWN_LAYERS = query(
    PATHS_CTE,
    """
    SELECT 'staging' AS layer, 'costcenter_raw' AS table_name, count(*) AS rows_removed, false AS still_exists
    FROM costcenter_raw
    UNION ALL SELECT 'final', 'cost', count(*), false FROM costs_raw
    UNION ALL SELECT 'final', 'costcenter', count(*), false FROM paths
    UNION ALL SELECT 'final', 'bi_hi', count(*), false FROM paths
    """,
)
