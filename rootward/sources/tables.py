"""Input tables and their explicit schemas.

Schemas are never inferred: inference requires an extra pass over the files and would parse the ID ``007`` as 7.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COSTCENTERS_SCHEMA = "id string, name string, parentid string"
COSTS_SCHEMA = "id string, date date, amount decimal(18,2), costcenterid string, description string"
CHANGES_SCHEMA = (
    "change_id bigint, recorded_at timestamp, effective_on date, "
    "id string, name string, parentid string, deleted boolean"
)
FILE_LINES_SCHEMA = "file_name string, line_no int, line string"

SCHEMAS = {
    "costcenter_raw": COSTCENTERS_SCHEMA,
    "costs_raw": COSTS_SCHEMA,
    "costcenter_changes": CHANGES_SCHEMA,
    "costcenter_csv": FILE_LINES_SCHEMA,
    "costs_csv": FILE_LINES_SCHEMA,
    "cost_plans": "plan_id bigint, costcenterid string, plan_year int, amount decimal(18,2)",
    "report_requests": (
        "request_id bigint, employee_id bigint, costcenterid string, "
        "include_self boolean, date_from date, date_to date"
    ),
    "employees": (
        "employee_id bigint, name string, manager_id bigint, costcenterid string, "
        "salary decimal(18,2), hired_on date, left_on date"
    ),
    "materials": (
        "material_id bigint, name string, kind string, unit_cost decimal(18,2), stock bigint, demand bigint"
    ),
    "bom_links": (
        "link_id bigint, parent_id bigint, component_id bigint, quantity int, valid_from date, valid_to date"
    ),
    "built_units": (
        "unit_id bigint, parent_unit_id bigint, material_id bigint, quantity int, "
        "lot string, built_on date, defective boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
