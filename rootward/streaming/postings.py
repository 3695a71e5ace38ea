"""Streaming jobs that consume cost postings. Jobs that need the hierarchy read the warehouse's path table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rootward.analytics.costs import current_plans, dated, posting_measures
from rootward.functions.paths import PATH_COLUMN, division_of
from rootward.functions.values import cents, month_label
from rootward.operators.rollup import explode_to_ancestors, own_totals, rollup, sums
from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import measured
from rootward.scale.skew import skew_join
from rootward.sources.deltas import DeltaTable
from rootward.sources.tables import COSTS_SCHEMA
from rootward.sources.warehouse import BATCH_COLUMN, Warehouse
from rootward.streaming.batches import append_deduplicated, start

LIVE_TOTALS_TABLE = "live_subtree_totals"
DAILY_DIVISION_TOTALS_TABLE = "daily_division_totals"
ENRICHED, HELD = "cost_with_path", "cost_held"
DISTINCT_COSTS_TABLE = "cost_distinct"
BUDGET_USE, ALERTS = "budget_use", "budget_alerts"


def keep_subtree_totals(
    warehouse: Warehouse, postings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the rolled-up ``postings``, ``total_cents`` and ``last_posted`` of each cost center."""
    merge_exprs = {
        "postings": "sum(postings)",
        "total_cents": "sum(total_cents)",
        "last_posted": "max(last_posted)",
    }
    totals_table = DeltaTable(
        warehouse.final(LIVE_TOTALS_TABLE), ["ancestor_id"], merge_exprs
    )
    agg_exprs = [F.expr(expr).alias(name) for name, expr in merge_exprs.items()]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = explode_to_ancestors(
            warehouse.paths.read(), measured(batch_df.groupBy("id").agg(*agg_exprs))
        )
        totals_table.apply(
            exploded_df.groupBy("ancestor_id").agg(*agg_exprs), str(batch_id)
        )

    measures_df = postings.select("costcenterid", F.lit(1), cents(), "date")
    return start(
        measures_df.toDF("id", "postings", "total_cents", "last_posted"),
        process_batch,
        warehouse,
        LIVE_TOTALS_TABLE,
        interval,
    )


def keep_division_days(
    warehouse: Warehouse, postings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily totals per division. Late postings update the totals for their posting date."""
    measures = posting_measures()
    totals_table = DeltaTable.of_sums(
        warehouse.final(DAILY_DIVISION_TOTALS_TABLE),
        ["division_id", "date"],
        list(measures),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        divisions_df = warehouse.paths.read().select(
            "id", division_of().alias("division_id")
        )
        daily_totals_df = skew_join(
            divisions_df, measured(own_totals(batch_df, measures, by=["date"])), "id"
        )
        totals_table.apply(
            daily_totals_df.groupBy("division_id", "date").agg(*sums(measures)),
            str(batch_id),
        )

    return start(
        dated(postings).select("costcenterid", "date", "amount"),
        process_batch,
        warehouse,
        DAILY_DIVISION_TOTALS_TABLE,
        interval,
    )


def enrich(
    warehouse: Warehouse, postings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each posting once per path of its cost center. Unmatched postings go to a quarantine table."""
    enriched_table = warehouse.final(ENRICHED)
    quarantine_table = warehouse.staging(HELD)
    enriched_table.create(
        f"{COSTS_SCHEMA}, {PATH_COLUMN} array<string>, {BATCH_COLUMN} bigint",
        [BATCH_COLUMN],
    )
    quarantine_table.create(f"{COSTS_SCHEMA}, {BATCH_COLUMN} bigint", [BATCH_COLUMN])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths_df = warehouse.paths.read().select(
            F.col("id").alias("costcenterid"), PATH_COLUMN
        )
        joined_df = skew_join(batch_df, paths_df, "costcenterid", "left").persist()
        try:
            enriched_table.write_batch(
                batch_id, joined_df.where(F.col(PATH_COLUMN).isNotNull())
            )
            quarantine_table.write_batch(
                batch_id, joined_df.where(F.col(PATH_COLUMN).isNull()).drop(PATH_COLUMN)
            )
        finally:
            joined_df.unpersist()

    return start(postings, process_batch, warehouse, ENRICHED, interval)


def drop_repeats(
    warehouse: Warehouse, postings: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate postings across batches. Duplicates share a date, so only the matching months are scanned."""
    table = warehouse.final(DISTINCT_COSTS_TABLE)
    table.create(
        f"{COSTS_SCHEMA}, month string, {BATCH_COLUMN} bigint", ["month", BATCH_COLUMN]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_deduplicated(
            table, batch_id, batch_df.withColumn("month", month_label())
        )

    return start(postings, process_batch, warehouse, DISTINCT_COSTS_TABLE, interval)


def watch_budgets(
    warehouse: Warehouse,
    postings: DataFrame,
    plans: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per subtree and year, in the batch where spending first exceeds the budget.

    Budgets are rolled up from ``plans`` when the stream first starts. Credits do not reduce spending.
    """
    keys = ["ancestor_id", "year"]
    alerts_table = warehouse.final(ALERTS)
    usage_table = DeltaTable.of_sums(
        warehouse.final(BUDGET_USE),
        keys,
        ["budget_cents", "spent_cents"],
        "budget_cents > 0",
    )
    zero = F.lit(0).cast("long")
    alerts_table.create(
        f"id string, year bigint, budget_cents bigint, spent_cents bigint, {BATCH_COLUMN} bigint",
        [BATCH_COLUMN],
    )
    if not usage_table.table.exists():
        budgets_df = rollup(
            warehouse.paths.read(),
            current_plans(plans),
            {"budget_cents": "plan_cents"},
            by=["year"],
        )
        usage_table.table.replace(
            budgets_df.where(usage_table.visible).withColumn("spent_cents", zero)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = explode_to_ancestors(
            warehouse.paths.read(),
            measured(own_totals(batch_df, {"added": cents()}, by=["year"])),
        )
        batch_spend_df = checkpoint(exploded_df.groupBy(*keys).agg(*sums(["added"])))
        usage_table.apply(
            batch_spend_df.withColumns(
                {"budget_cents": zero, "spent_cents": F.col("added")}
            ),
            str(batch_id),
        )
        overspend = F.col("spent_cents") - F.col("budget_cents")
        newly_exceeded_df = (
            usage_table.read_keys(batch_spend_df)
            .join(batch_spend_df, keys)
            .where((overspend > 0) & (overspend <= F.col("added")))
        )
        alerts_table.write_batch(
            batch_id,
            newly_exceeded_df.drop("added").withColumnRenamed("ancestor_id", "id"),
        )

    year = F.year("date").cast("long").alias("year")
    spending_df = (
        dated(postings)
        .where(F.col("amount") > 0)
        .select("costcenterid", "amount", year)
    )
    return start(spending_df, process_batch, warehouse, ALERTS, interval)
