"""Split a subtree into its own warehouse, leaving both sides self-contained."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.errors import DataError
from rootward.functions.paths import PATH_COLUMN, parent_of, format_path
from rootward.functions.values import sum_or_zero
from rootward.jobs.hierarchy import materialize_levels
from rootward.operators.traversal import build_paths
from rootward.operators.tree import deduplicate_nodes
from rootward.scale.scratch import checkpoint, releasing_scratch, union_all
from rootward.scale.sizes import measured
from rootward.scale.skew import skew_join
from rootward.sources.warehouse import Table, Warehouse

PLANS, EMPLOYEES = "cost_plans", "employees"


@releasing_scratch()
def carve_out(
    carved: Warehouse,
    kept: Warehouse,
    node: Any,
    nodes: DataFrame,
    costs: DataFrame,
    plans: DataFrame,
    employees: DataFrame,
) -> None:
    """Write the subtree of ``node``, which becomes a root, to ``carved``, and the rest of the tree to ``kept``.

    Postings, plans and employees are routed by cost center, and go to ``kept`` if it is null or not in the tree.
    References to a manager in the other warehouse are set to null and flagged with ``manager_cut``.
    """
    tree = build_paths(deduplicate_nodes(nodes))
    node_position = F.array_position(PATH_COLUMN, node)
    subtree_ids = measured(
        tree.where(node_position > 0).select(F.col("id").alias("costcenterid"))
    )
    carved_employee_ids = measured(
        skew_join(employees, subtree_ids, "costcenterid", "left_semi").select(
            "employee_id"
        )
    )
    carved_managers = carved_employee_ids.select(
        F.col("employee_id").alias("manager_id"), F.lit(True).alias("manager_leaves")
    )
    kept_managers = employees.join(
        carved_employee_ids, "employee_id", "left_anti"
    ).select("employee_id", F.lit(False))
    flagged_employees = checkpoint(
        skew_join(employees, carved_managers.union(kept_managers), "manager_id", "left")
    )

    for warehouse, is_carved, join_type in (
        (carved, True, "left_semi"),
        (kept, False, "left_anti"),
    ):
        rerooted_path = F.slice(
            PATH_COLUMN, F.greatest(node_position, F.lit(1)), F.size(PATH_COLUMN)
        )
        warehouse.paths.replace(
            tree.where((node_position > 0) == is_carved).withColumn(
                PATH_COLUMN, rerooted_path
            )
        )
        warehouse.nodes.replace(
            warehouse.paths.read()
            .withColumn("parentid", parent_of())
            .select(*nodes.columns)
        )
        materialize_levels(warehouse)
        is_manager_cut = F.coalesce(F.col("manager_leaves") != is_carved, F.lit(False))
        updated_employees = flagged_employees.withColumns(
            {
                "manager_id": F.when(~is_manager_cut, F.col("manager_id")),
                "manager_cut": is_manager_cut,
            }
        )
        source_dfs = {
            "postings": costs,
            "plans": plans,
            "staff": updated_employees.select(*employees.columns, "manager_cut"),
        }
        for name, table in _get_fact_tables(warehouse).items():
            table.replace(
                skew_join(
                    source_dfs[name], subtree_ids, "costcenterid", join_type
                ).select(*source_dfs[name].columns)
            )

    for name, source_df in source_dfs.items():
        written_df = (
            _get_fact_tables(carved)[name]
            .read()
            .union(_get_fact_tables(kept)[name].read())
        )
        if (actual := written_df.count()) != (expected := source_df.count()):
            raise DataError(
                f"The two sides hold {actual} {name} instead of {expected}."
            )


def build_inventory(
    warehouses: Mapping[str, Warehouse], remainder_on: str
) -> DataFrame:
    """Return the ``path`` and direct counts of postings, plans, staff and removed manager links per ``id`` and ``side``.

    The ``remainder_on`` side has one row with a null id, which counts records that match no cost center in the tree.
    """
    measure_names = ("postings", "plans", "staff", "managers_cut")
    side_dfs = []
    for side, warehouse in warehouses.items():
        facts = warehouse.spark.range(int(side == remainder_on)).select(
            F.lit(None).cast("string").alias("costcenterid")
        )
        for name, table in _get_fact_tables(warehouse).items():
            extra_columns = (
                [F.col("manager_cut").cast("int").alias("managers_cut")]
                if name == "staff"
                else []
            )
            facts = facts.unionByName(
                table.read().select(
                    "costcenterid", F.lit(1).alias(name), *extra_columns
                ),
                True,
            )
        aggregations = [sum_or_zero(name).alias(name) for name in measure_names]
        direct_counts = facts.groupBy("costcenterid").agg(*aggregations)
        joined = warehouse.paths.read().join(
            direct_counts, F.col("id") == F.col("costcenterid"), "full"
        )
        labelled = joined.withColumns({"side": F.lit(side), "path": format_path()})
        side_dfs.append(labelled.groupBy("id", "side", "path").agg(*aggregations))
    return union_all(side_dfs)


def _get_fact_tables(warehouse: Warehouse) -> dict[str, Table]:
    return {
        "postings": warehouse.costs,
        "plans": warehouse.final(PLANS),
        "staff": warehouse.final(EMPLOYEES),
    }
