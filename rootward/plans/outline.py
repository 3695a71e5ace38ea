"""Reports on the hierarchy in outline (depth-first preorder) order, where each subtree is a contiguous range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootward.analytics.costs import convert_amounts_to_cents, total_cents
from rootward.functions.paths import PATH_COLUMN
from rootward.jobs.outline import StoredOutline, store_outline
from rootward.operators.outline import outline, rollup_by_ranges
from rootward.operators.traversal import build_paths
from rootward.plans.inputs import DIVISION, load_all_paths, read_costs, read_nodes
from rootward.scale.scratch import union_all
from rootward.sources.warehouse import Warehouse
from rootward.sql import load_script, using

_POSTINGS_BELOW = """
    SELECT id, date, bigint(amount * 100) AS amount_cents, costcenterid, description FROM outline_facts_under(:node)
"""


def store_costs_in_outline_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write paths and postings in outline order and return each position with its range and running totals."""
    return _materialize_outline(spark, data_dir).positions()


def outline_subtree(
    spark: SparkSession, data_dir: str, node: str = DIVISION
) -> DataFrame:
    """Return a cost center and its descendants using range scans of the stored outline."""
    return _materialize_outline(spark, data_dir).subtree(node).drop(PATH_COLUMN)


def outline_facts_under(
    spark: SparkSession, data_dir: str, node: str = DIVISION
) -> DataFrame:
    """Return the postings strictly below a cost center, reading only its sections of the stored outline."""
    return convert_amounts_to_cents(
        _materialize_outline(spark, data_dir).facts_under(node)
    )


def outline_totals(
    spark: SparkSession, data_dir: str, node: str = DIVISION
) -> DataFrame:
    """Compute subtree costs excluding and including the node itself, using only the stored running totals."""
    stored_outline = _materialize_outline(spark, data_dir)
    return union_all(
        stored_outline.total_under(node, include_self).withColumn(
            "include_self", F.lit(include_self)
        )
        for include_self in (False, True)
    )


def outline_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up costs for every cost center as differences of prefix sums, which suits deep hierarchies."""
    return rollup_by_ranges(
        outline(load_all_paths(spark, data_dir)),
        read_costs(spark, data_dir),
        total_cents(),
    )


def outline_from_sql(
    spark: SparkSession, data_dir: str, node: str = DIVISION
) -> DataFrame:
    """Materialize the outline, then query its sections in pure SQL for the postings strictly below a cost center."""
    warehouse = Warehouse.for_one_run(spark)
    _materialize_outline(spark, data_dir, warehouse)
    with using(warehouse):
        spark.sql(load_script("define_outline"))
        return spark.sql(_POSTINGS_BELOW, {"node": node})


def _materialize_outline(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> StoredOutline:
    paths_df = build_paths(read_nodes(spark, data_dir))
    return store_outline(
        warehouse or Warehouse.for_one_run(spark), paths_df, read_costs(spark, data_dir)
    )
