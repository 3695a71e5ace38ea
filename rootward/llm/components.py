"""Connected components via large-star/small-star (Kiveris et al., "Connected components in MapReduce and beyond")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.scale.scratch import checkpoint
from rootward.scale.skew import skew_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node has no row of its own. The number of iterations is logarithmic, and the edge count never grows.
    """
    edges_df = checkpoint(edges_df.select("node", "root").distinct())
    while not _is_star_forest(edges_df):
        symmetric_df = edges_df.union(edges_df.select("root", "node"))
        large_star_df = _with_min_neighbour(symmetric_df).where(
            F.col("root") > F.col("node")
        )
        edges_df = checkpoint(
            large_star_df.select("root", "least").toDF("node", "root")
        )
        small_star_df = (
            _with_min_neighbour(edges_df)
            .select(F.explode(F.array("node", "root")), "least")
            .toDF("node", "root")
        )
        edges_df = checkpoint(
            small_star_df.where(F.col("node") != F.col("root")).distinct()
        )
    return edges_df


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return skew_join(
        edges_df,
        edges_df.groupBy("node").agg(F.least("node", F.min("root")).alias("least")),
        "node",
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_node").alias("has_root"), F.count("*").alias("edges")
    )
    return degrees_df.where("has_root = 1 AND edges > 1").isEmpty()
