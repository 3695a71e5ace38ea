"""Tests for broadcast usage in traversals with many iterations."""

from pyspark.sql import functions as F

from rootward.operators import walk
from rootward.scale.scratch import checkpoint, checkpoint_observing
from rootward.scale.sizes import estimate_size_bytes
from tests.building import make_df, links, settings
from tests.comparing import collect_row_counts, get_physical_plan


def test_broadcasts_do_not_accumulate_across_iterations(spark, monkeypatch):
    edges_df = checkpoint(
        links(spark, [(node ^ 1, node) for node in range(4000)], "long")
    )
    broadcast_flags = []

    def checkpoint_spy(df, **metrics):
        broadcast_flags.append("BroadcastExchange" in get_physical_plan(df))
        return checkpoint_observing(df, **metrics)

    monkeypatch.setattr(walk, "checkpoint_observing", checkpoint_spy)
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(estimate_size_bytes(edges_df))},
    ):
        result_df = walk.spread(
            make_df(spark, [(0, 2.0**15)], "id long, amount double"),
            edges_df,
            at="id",
            source="parentid",
            advance={"id": walk.edge_col("id"), "amount": F.col("amount") / 2},
            combine={"amount": F.sum},
            where=F.col("amount") > 1,
        )
    assert collect_row_counts(result_df) == {(0, 43_690): 1, (1, 21_845): 1}
    assert (
        len(broadcast_flags) > 2 and broadcast_flags[0] and not any(broadcast_flags[2:])
    )
