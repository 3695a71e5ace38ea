"""Batch evaluation of subtree cost requests, without joining requests to individual postings or descendants."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN, parent_path
from rootward.functions.values import cents, coalesce_zero, sum_or_zero
from rootward.operators.paths import closure
from rootward.operators.rollup import explode_to_ancestors, own_totals
from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import measured, materialize_if_needed
from rootward.scale.skew import skew_join

# Undated postings get a sentinel that sorts after every real day, so only unbounded requests include them.
_LAST_DAY, _UNDATED = 2**31 - 2, 2**31 - 1

# Nodes with at most this many cutoff days replicate them to their whole subtree. Others are aggregated per day.
_FEW_CUTOFFS = 32


def compute_request_totals(
    paths: DataFrame, costs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute ``postings`` and ``total_cents`` for each request's node, date range and ``include_self`` flag.

    Each requested node gets cumulative sums over time, and a request's result is their difference at two cutoff days.
    A node with few ``cutoffs`` needs only one sum per cutoff, so its days are pre-aggregated before the shuffle.
    For other nodes, window size is bounded by the number of calendar days, regardless of posting or request volume.
    """
    measures = {
        "postings": F.lit(1),
        "amounts": F.col("amount").isNotNull().cast("int"),
        "cents": cents(),
    }
    costs_with_day = costs.withColumn(
        "day", F.coalesce(F.unix_date("date"), F.lit(_UNDATED))
    )
    bounds = requests.select(
        "request_id",
        F.col("costcenterid").alias("ancestor_id"),
        "include_self",
        _date_range_bounds(),
    )
    requested_nodes = measured(
        bounds.groupBy("ancestor_id").agg(F.collect_set("day").alias("cutoffs"))
    )
    daily_totals = _compute_daily_totals(
        _build_requested_chains(paths, requested_nodes),
        own_totals(costs_with_day, measures, by=["day"]),
        list(measures),
    )

    probes = bounds.select("ancestor_id", "day", F.lit(True).alias("probe")).distinct()
    cumulative_window = Window.partitionBy("ancestor_id").orderBy("day")
    running_totals = (
        daily_totals.unionByName(probes, allowMissingColumns=True)
        .withColumns(
            {
                column: F.sum(column).over(cumulative_window)
                for column in daily_totals.columns[2:]
            }
        )
        .where("probe")
    )
    request_totals = (
        skew_join(bounds, running_totals, ["ancestor_id", "day"], "left")
        .groupBy("request_id")
        .agg(
            *(
                sum_or_zero(F.col("sign") * _select_requested_measure(name)).alias(name)
                for name in measures
            )
        )
    )
    return request_totals.select(
        "request_id",
        "postings",
        F.when(F.col("amounts") > 0, F.col("cents")).alias("total_cents"),
    )


def compute_reader_totals(
    tree: DataFrame, costs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute totals over the union of each reader's requested subtrees, counting overlaps once.

    Requests nested under another request from the same reader are redundant. The remaining ones cover
    disjoint subtrees, so their rollups can be summed directly.
    """
    reader_requests = requests.groupBy(
        "employee_id", F.col("costcenterid").alias("id")
    ).agg(F.max("include_self").alias("include_self"), F.count("*").alias("requests"))
    reader_requests = materialize_if_needed(reader_requests)
    ancestors = skew_join(
        reader_requests.select("employee_id", "id"),
        tree.select("id", PATH_COLUMN),
        "id",
    )
    ancestors = checkpoint(
        ancestors.select(
            "employee_id",
            F.col("id").alias("wish"),
            F.explode(parent_path()).alias("id"),
        )
    )
    nested_requests = skew_join(
        ancestors, reader_requests, ["employee_id", "id"], "left_semi"
    ).select("employee_id", "wish")
    top_level_requests = reader_requests.join(
        nested_requests.withColumnRenamed("wish", "id"),
        ["employee_id", "id"],
        "left_anti",
    )

    measure_names = ("costcenters", "postings", "total_cents")
    ancestor_rows = explode_to_ancestors(
        tree, own_totals(costs, {"postings": F.lit(1), "total_cents": cents()}), "left"
    )
    subtrees = ancestor_rows.withColumn("costcenters", F.lit(1)).groupBy(
        F.col("ancestor_id").alias("id")
    )
    reader_totals = (
        skew_join(
            materialize_if_needed(top_level_requests),
            subtrees.agg(*_inclusive_and_strict_sums(measure_names)),
            "id",
        )
        .groupBy("employee_id")
        .agg(
            *(
                F.sum(_select_requested_measure(name)).alias(name)
                for name in measure_names
            )
        )
    )
    request_counts = reader_requests.groupBy("employee_id").agg(
        F.sum("requests").alias("requests")
    )
    zero_filled_counts = {
        name: coalesce_zero(name) for name in ("costcenters", "postings")
    }
    return request_counts.join(reader_totals, "employee_id", "left").withColumns(
        zero_filled_counts
    )


def _build_requested_chains(paths: DataFrame, asked: DataFrame) -> DataFrame:
    """Reduce each distinct path to its requested ids, with its occurrence count in ``copies``.

    Ids aggregated per day share one ``chain``. Every other id gets a single-element chain with its ``cutoffs``.
    """
    distinct_paths = materialize_if_needed(
        paths.groupBy("id", PATH_COLUMN).agg(F.count("*").alias("copies"))
    )
    path_closure = closure(
        distinct_paths.withColumn("path_key", F.xxhash64(PATH_COLUMN))
    )
    has_few_cutoffs = F.size("cutoffs") <= _FEW_CUTOFFS

    daily_chains = skew_join(
        path_closure,
        measured(asked.where(~has_few_cutoffs).select("ancestor_id")),
        "ancestor_id",
        "left_semi",
    )
    chain = F.sort_array(F.collect_set(F.struct("level", "ancestor_id")))["ancestor_id"]
    daily_chains = (
        daily_chains.groupBy("id", "path_key", "copies")
        .agg(chain.alias("chain"))
        .drop("path_key")
    )

    cutoff_chains = skew_join(path_closure, asked.where(has_few_cutoffs), "ancestor_id")
    cutoff_chains = cutoff_chains.select(
        "id", "copies", F.array("ancestor_id").alias("chain"), "cutoffs"
    )
    return daily_chains.unionByName(cutoff_chains, allowMissingColumns=True)


def _compute_daily_totals(
    chains: DataFrame, own: DataFrame, names: list[str]
) -> DataFrame:
    """Pre-aggregate daily totals at the nearest ancestor in each chain, then roll them up to the other ancestors.

    For chains with ``cutoffs``, each day is bucketed to the first cutoff on or after it. Days after the last cutoff
    go to a sentinel bucket that none of the node's requests include.
    """
    is_own = F.col("id") == F.element_at("chain", -1)
    next_cutoff = F.array_min(
        F.filter("cutoffs", lambda cutoff: cutoff >= F.col("day"))
    )
    day_bucket = F.when(F.isnull("cutoffs"), F.col("day")).otherwise(
        F.coalesce(next_cutoff, F.lit(_UNDATED))
    )
    chain_totals = own.join(chains, "id").groupBy(
        "chain", is_own.alias("is_own"), day_bucket.alias("day")
    )
    chain_totals = chain_totals.agg(
        *(F.sum(F.col(name) * F.col("copies")).alias(name) for name in names)
    )
    ancestor_rows = closure(chain_totals.withColumnRenamed("chain", PATH_COLUMN))
    ancestor_rows = ancestor_rows.withColumn(
        "distance", F.col("distance") + (~F.col("is_own")).cast("int")
    )
    return ancestor_rows.groupBy("ancestor_id", "day").agg(
        *_inclusive_and_strict_sums(names)
    )


def _inclusive_and_strict_sums(names: Iterable[str]) -> list[Column]:
    """Build two sums per measure over ancestor rows: one including the node itself, and ``strict_*`` excluding it."""
    is_descendant = F.col("distance") > 0
    return [
        total
        for name in names
        for total in (
            F.sum(name).alias(name),
            F.sum(F.when(is_descendant, F.col(name))).alias(f"strict_{name}"),
        )
    ]


def _select_requested_measure(name: str) -> Column:
    return F.when(F.col("include_self"), F.col(name)).otherwise(F.col(f"strict_{name}"))


def _date_range_bounds() -> Column:
    """Generate two rows per request: the ``day`` whose cumulative sum is added, and the one whose sum is subtracted."""
    start_day = F.unix_date("date_from")
    end_day = F.unix_date("date_to")
    sign = F.when(start_day > end_day, 0).otherwise(1)
    upper_bound = F.coalesce(
        end_day, F.when(start_day.isNull(), _UNDATED).otherwise(_LAST_DAY)
    )
    return F.inline(
        F.array(
            F.struct(upper_bound.alias("day"), sign.alias("sign")),
            F.struct((start_day - 1).alias("day"), (-sign).alias("sign")),
        )
    )
