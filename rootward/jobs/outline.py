"""Store paths and postings in outline (depth-first preorder) order, so a subtree query scans only that subtree.

``outline_ranges`` has one row per position, with its subtree range and running totals, and is looked up by id.
``outline_paths`` and ``outline_costs`` are partitioned into sections of roughly equal size, each sorted by
position. A row's section is derived from the running totals, so no sampling is needed, and a skewed cost center
with a large share of all postings simply spans several sections.

Incremental loads are written to a separate delta table, also sorted by position to allow Parquet row group skipping.
Entries superseded by a correction stay in their sections, and the view filters them out by id without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from rootward.errors import DataError
from rootward.functions.paths import PATH_COLUMN, is_descendant_of, format_path
from rootward.functions.values import cents, coalesce_zero, sum_or_zero
from rootward.operators.outline import outline, add_range_sums
from rootward.operators.rollup import DEFAULT_JOIN_KEY, Measures, own_totals
from rootward.scale.bloom import filter_by_keys
from rootward.scale.scratch import checkpoint, checkpoint_observing, releasing_scratch
from rootward.scale.sizes import is_estimated_small, measured, materialize_if_needed
from rootward.scale.skew import join_by_frequency, skew_join
from rootward.sources.cost_ledger import CostChanges, CostLedger
from rootward.sources.releases import Release, read_consistent_snapshot
from rootward.sources.superseding import MergeOnReadView
from rootward.sources.warehouse import (
    BATCH_COLUMN,
    FINAL,
    Table,
    Warehouse,
    choose_bucket_count,
)

# Target rows per section. Small tables still get several partitions, and the cap keeps partition listing fast.
ROWS_PER_SECTION = 4_000_000
MIN_SECTIONS = 16
MAX_SECTIONS = 100_000

# Metadata keys on the ranges table: the last load included in the outline, and a fingerprint of its source files.
_THROUGH, _SOURCES = "through_load", "sources"


@releasing_scratch()
def refresh_outline(warehouse: Warehouse, rebuild: bool = False) -> StoredOutline:
    """Refresh the outline from the stored paths and costs, incrementally where possible.

    Each new load is applied exactly once, even if the job fails midway. Appends do not read existing postings.
    Corrections scan three columns to find the entries they supersede, without shuffling or rewriting any section.
    Any other change, such as a period close, a compaction or new paths, triggers a full rebuild.

    :param rebuild: force a full rebuild, which compacts incrementally loaded postings into the sections.
    """
    ledger = CostLedger(warehouse)
    paths = warehouse.paths.read()
    notes = _get_outline_tables(warehouse)[0].notes()
    watermark = int(notes.get(_THROUGH, 0))
    last_load = ledger.last_load()
    if not rebuild and notes == _fingerprint_sources(
        paths, ledger.stored(watermark), watermark
    ):
        if last_load == watermark:
            return StoredOutline(warehouse)
        if last_load > watermark:
            changes = ledger.changed_by(watermark + 1, last_load)
            return _apply_incremental_changes(
                warehouse,
                changes,
                watermark + 1,
                _fingerprint_sources(paths, ledger.stored(last_load), last_load),
            )
    return store_outline(
        warehouse, paths, notes=_fingerprint_sources(paths, ledger.stored(), last_load)
    )


@releasing_scratch()
def store_outline(
    warehouse: Warehouse,
    paths: DataFrame | None = None,
    costs: DataFrame | None = None,
    notes: Mapping[str, str] | None = None,
) -> StoredOutline:
    """Replace the three outline tables in one release, by default from the stored paths and costs.

    Each posting produces one entry per path that ends at its cost center. The tables are a snapshot: they reflect
    later postings and changes only after this job or :func:`refresh_outline` runs.
    """
    paths = materialize_if_needed(warehouse.paths.read() if paths is None else paths)
    costs = warehouse.costs.read() if costs is None else costs
    outline_df = outline(paths).withColumnRenamed("paths", "own_paths")
    totals = _compute_position_totals(outline_df, costs)
    totals, counts = checkpoint_observing(
        totals, paths=F.sum("own_paths"), entries=F.sum("own_entries")
    )
    counts = {metric: counts.get(metric) or 0 for metric in ("paths", "entries")}
    section_columns = {
        f"{metric}_sections": _sections(metric, row_count)
        for metric, row_count in counts.items()
    }

    release, (range_table, path_table, cost_table) = Release(), _get_outline_tables(
        warehouse
    )
    ranges = _stage_ranges(
        release, range_table, outline_df, totals, notes, section_columns
    )
    path_rank_ranges = ranges.select(
        PATH_COLUMN, F.struct("position", "paths_before", "own_paths").alias("_slots")
    )
    positioned_paths = skew_join(paths, path_rank_ranges, PATH_COLUMN).select(
        *paths.columns, "_slots"
    )
    release.stage(
        path_table,
        _partition_by_section(positioned_paths, "paths", counts["paths"]),
        ["section"],
    )
    entries = join_by_frequency(
        costs, _compute_entry_rank_ranges(totals), DEFAULT_JOIN_KEY, "_postings"
    ).select(*costs.columns, "_slots")
    stored_count = release.stage(
        cost_table,
        _partition_by_section(entries, "entries", counts["entries"]),
        ["section"],
    ).count()
    if stored_count != counts["entries"]:
        raise DataError(
            f"{stored_count} entries were stored, but {counts['entries']} counted. Have the costs changed?"
        )
    release.publish()
    return StoredOutline(warehouse)


class StoredOutline:
    """Query interface over a snapshot of the outline tables, taken when this object is created."""

    def __init__(self, warehouse: Warehouse):
        self.ranges, self.paths, self.entries = read_consistent_snapshot(
            *_get_outline_tables(warehouse)
        )

    def positions(self) -> DataFrame:
        """Return each position with its path and range, and the entry count and cents before and within the range."""
        total_columns = (
            "entries_before",
            "cents_before",
            F.col("total_entries").alias("entries"),
            "total_cents",
        )
        return self.ranges.select(
            "position", format_path().alias("path"), "last_position", *total_columns
        )

    def subtree(self, node: Any, include_self: bool = True) -> DataFrame:
        """Return the paths that pass through ``node``, equivalent to :func:`~rootward.operators.paths.subtree`."""
        return self._paths_under(node, include_self).drop("position", "section")

    def facts_under(self, node: Any, include_self: bool = False) -> DataFrame:
        """Return the postings below ``node``, once per path. A node with one range needs only a scan, no shuffle."""
        entries, is_exact = self._near(self.entries, "entries", node, include_self)
        if not is_exact:
            positions = measured(
                self._paths_under(node, include_self).select("position").distinct()
            )
            entries = skew_join(entries, positions, "position", "left_semi")
        return entries.drop("position", "section")

    def total_under(self, node: Any, include_self: bool = False) -> DataFrame:
        """Return one row with the ``postings`` and ``total_cents`` of :meth:`facts_under`, using only the node's ranges."""

        def sum_metric(metric: str) -> Column:
            return sum_or_zero(
                F.col(f"total_{metric}")
                - (0 if include_self else F.col(f"own_{metric}"))
            )

        total_cents = F.when(sum_metric("amounts") > 0, sum_metric("cents")).alias(
            "total_cents"
        )
        return self.ranges.where(F.col("id") == node).agg(
            sum_metric("entries").alias("postings"), total_cents
        )

    def _paths_under(self, node: Any, include_self: bool) -> DataFrame:
        paths, is_exact = self._near(self.paths, "paths", node, include_self)
        return paths if is_exact else paths.where(is_descendant_of(node, include_self))

    def _near(
        self, df: DataFrame, metric: str, node: Any, include_self: bool
    ) -> tuple[DataFrame, bool]:
        """Prune ``df`` to the node's ranges. Returns the rows and whether they are exact rather than a superset.

        The result is exact if the node has at most one range. The overall bounds are pushed down into the scan.
        Sections between ranges are skipped by dynamic partition pruning, since a node may have any number of ranges,
        while the number of sections is bounded.
        """
        node_ranges = self.ranges.where(F.col("id") == node).select(
            (F.col("position") + int(not include_self)).alias("first"),
            F.col("last_position").alias("last"),
            F.col(f"{metric}_sections")["own" if include_self else "below"].alias(
                "low"
            ),
            F.col(f"{metric}_sections")["last"].alias("high"),
        )
        bounds = F.min("first"), F.max("last"), F.min("low"), F.max("high")
        num_ranges, min_position, max_position, min_section, max_section = (
            node_ranges.agg(F.count("*"), *bounds).first()
        )
        df = df.where(
            F.col("position").between(min_position, max_position)
            & F.col("section").between(min_section, max_section)
        )
        if num_ranges <= 1:
            return df, True
        sections = (
            node_ranges.where("low <= high")
            .select(F.explode(F.sequence("low", "high")).alias("section"))
            .distinct()
        )
        return df.join(F.broadcast(sections), "section", "left_semi"), False


def _get_outline_tables(warehouse: Warehouse) -> tuple[Table, Table, Table]:
    range_table = warehouse.table(FINAL, "outline_ranges", searched=["id"])
    return (
        range_table,
        warehouse.final("outline_paths"),
        warehouse.final("outline_costs"),
    )


def _fingerprint_sources(
    paths: DataFrame, costs: DataFrame, watermark: int
) -> dict[str, str]:
    """Return the watermark and a hash of the input file names.

    Files are immutable and their names are never reused, so identical names imply identical data.
    """
    files = sorted([*paths.inputFiles(), *costs.inputFiles()])
    return {
        _THROUGH: str(watermark),
        _SOURCES: sha256("\n".join(files).encode()).hexdigest(),
    }


def _apply_incremental_changes(
    warehouse: Warehouse, changes: CostChanges, batch_id: int, notes: Mapping[str, str]
) -> StoredOutline:
    """Publish the new entries, the ids whose entries they supersede, and the updated running totals in one release.

    ``batch_id`` is the first pending load, so a retry overwrites any partitions left by a failed attempt.
    """
    snapshot, release, (range_table, _, cost_table) = (
        StoredOutline(warehouse),
        Release(),
        _get_outline_tables(warehouse),
    )
    section = F.col("entries_sections.own").alias("section")
    position_lookup = checkpoint(
        _explode_per_path(snapshot.ranges).select(
            F.col("id").alias(DEFAULT_JOIN_KEY), "position", section
        )
    )
    entries = checkpoint(
        skew_join(changes.added, position_lookup, DEFAULT_JOIN_KEY).select(
            *snapshot.entries.columns
        )
    )

    deltas = entries.select("position", "amount", F.lit(1).alias("sign"))
    if changes.corrected_ids is not None:
        superseded_entries = filter_by_keys(
            snapshot.entries.select("id", "position", "amount"), changes.corrected_ids
        )
        deltas = deltas.union(
            superseded_entries.select("position", "amount", F.lit(-1))
        )
    _stage_ranges(
        release,
        range_table,
        snapshot.ranges,
        _apply_entry_deltas(snapshot.ranges, deltas),
        notes,
    )
    release.stage_query(
        cost_table, _write_changes(cost_table, entries, changes.corrected_ids, batch_id)
    )
    release.publish()
    return StoredOutline(warehouse)


def _write_changes(
    table: Table, entries: DataFrame, corrected_ids: DataFrame | None, batch_id: int
) -> str:
    """Write one delta batch, not yet visible to readers, and return the view query for the resulting current entries."""
    base_table, added_table, corrected_table = [*table.stored_in(), None, None][:3]
    added_table = _write_batch(
        table, added_table, batch_id, _range_partition_by_position(entries)
    )
    union_query = f"SELECT *, 0L AS {BATCH_COLUMN} FROM {base_table} UNION ALL SELECT * FROM {added_table} WHERE {BATCH_COLUMN} <= {batch_id}"
    if corrected_ids is not None:
        corrected_table = _write_batch(
            table, corrected_table, batch_id, corrected_ids.hint("rebalance")
        )
    if not corrected_table:
        return f"SELECT * EXCEPT ({BATCH_COLUMN}) FROM ({union_query})"
    view = MergeOnReadView(
        table,
        union_query,
        f"SELECT * FROM {corrected_table} WHERE {BATCH_COLUMN} <= {batch_id}",
        ["id"],
    )
    rebuilt_view = view.by_new_filter(arrange=_range_partition_by_position)
    return rebuilt_view.query if rebuilt_view else view.by_present_filter()


def _write_batch(
    table: Table, backing_table: str | None, batch_id: int, df: DataFrame
) -> str:
    """Overwrite one batch partition of a Parquet table backing ``table``, creating it if needed. Returns its name."""
    backing_table = backing_table or table.create_version(
        f"{df.schema.toNullable().toDDL()}, {BATCH_COLUMN} bigint", [BATCH_COLUMN]
    )
    table.spark.sql(
        f"INSERT OVERWRITE {backing_table} PARTITION ({BATCH_COLUMN} = {batch_id}) SELECT * FROM {{rows}}",
        rows=df,
    )
    return backing_table


def _range_partition_by_position(entries: DataFrame) -> DataFrame:
    """Range-partition and sort the entries by position, with a salt to balance partitions when positions are skewed."""
    salted_df = entries.withColumn("_scatter", _scatter(entries)).repartitionByRange(
        "position", "_scatter"
    )
    return salted_df.drop("_scatter").sortWithinPartitions("position")


def _stage_ranges(
    release: Release,
    table: Table,
    ranges: DataFrame,
    totals: DataFrame,
    notes: Mapping[str, str] | None,
    derived_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """Stage the ranges with ``totals`` replacing any previous totals, and return the staged data.

    The two inputs are merged by a union and an aggregation within each bucket. A join on position would shuffle the
    paths a second time.
    """
    keys = ["position", "id"]
    num_buckets = None if is_estimated_small(ranges) else choose_bucket_count(ranges)
    unioned_df = ranges.drop(*totals.drop(*keys).columns).unionByName(
        totals, allowMissingColumns=True
    )
    unioned_df = (
        unioned_df.repartition(num_buckets, "id") if num_buckets else unioned_df
    )
    merged_df = unioned_df.groupBy(*keys).agg(
        *(F.first(name, True).alias(name) for name in unioned_df.drop(*keys).columns)
    )
    output_df = merged_df.withColumns(derived_columns or {})
    return release.stage(
        table,
        output_df,
        bucket_by="id" if num_buckets else None,
        notes=notes,
        buckets=num_buckets,
    )


def _explode_per_path(ranges: DataFrame) -> DataFrame:
    return ranges.withColumn("_copy", F.explode(F.sequence(F.lit(1), "own_paths")))


def _compute_entry_rank_ranges(totals: DataFrame) -> DataFrame:
    """Return one row per path with postings, with its posting count and its position's range of entry ranks."""
    return _explode_per_path(totals.where("own_entries > 0")).select(
        F.col("id").alias(DEFAULT_JOIN_KEY),
        F.struct("position", "entries_before", "own_entries").alias("_slots"),
        F.expr("own_entries div own_paths").alias("_postings"),
    )


def _measures() -> Measures:
    return {
        "entries": F.lit(1),
        "amounts": F.isnotnull("amount").cast("int"),
        "cents": cents(),
    }


def _compute_position_totals(outline_df: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute each position's own, preceding and subtree ``paths``, ``entries``, non-null ``amounts`` and ``cents``."""
    own_columns = {
        f"own_{name}": coalesce_zero(name) * F.col("own_paths") for name in _measures()
    }
    return _compute_running_totals(
        skew_join(
            outline_df.drop(PATH_COLUMN), own_totals(costs, _measures()), "id", "left"
        ).withColumns(own_columns)
    )


def _apply_entry_deltas(ranges: DataFrame, deltas: DataFrame) -> DataFrame:
    """Recompute the totals after applying ``deltas``: added or removed entries with ``position``, ``amount`` and ``sign``."""
    signed_sums = (
        F.sum(measure * F.col("sign")).alias(name)
        for name, measure in _measures().items()
    )
    own_columns = {
        f"own_{name}": F.col(f"own_{name}") + coalesce_zero(name)
        for name in _measures()
    }
    return _compute_running_totals(
        ranges.join(
            deltas.groupBy("position").agg(*signed_sums), "position", "left"
        ).withColumns(own_columns)
    )


def _compute_running_totals(df: DataFrame) -> DataFrame:
    """Return each position's own metrics and the running totals derived from them."""
    own_columns = [f"own_{name}" for name in _measures()]
    return add_range_sums(
        df.select("position", "id", "last_position", "own_paths", *own_columns),
        ["paths", *_measures()],
    )


def _compute_section_size(row_count: int) -> int:
    return 1 + row_count // min(
        max(row_count // ROWS_PER_SECTION, MIN_SECTIONS), MAX_SECTIONS
    )


def _section_index(rank: Column, section_size: Column) -> Column:
    return F.call_function("div", rank, section_size).cast("int")


def _sections(metric: str, row_count: int) -> Column:
    """Build a struct of the sections where a position's rows (``own``) and descendants (``below``) start, and end (``last``).

    ``last`` is the section of the first row after the range, because a position with no rows yet writes its future
    rows there.
    """
    start_rank = F.col(f"{metric}_before")
    section_size = F.lit(_compute_section_size(row_count))
    ranks = {
        "own": start_rank,
        "below": start_rank + F.col(f"own_{metric}"),
        "last": start_rank + F.col(f"total_{metric}"),
    }
    return F.struct(
        *(
            _section_index(rank, section_size).alias(name)
            for name, rank in ranks.items()
        )
    )


def _scatter(df: DataFrame) -> Column:
    """Return a hash-based salt that spreads the rows of one position and is deterministic across task retries."""
    atomic_columns = [
        df[field.name] for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(F.spark_partition_id(), *atomic_columns)


def _partition_by_section(df: DataFrame, metric: str, row_count: int) -> DataFrame:
    """Hash each row to a rank in its position's range, derive its section, and repartition to one task per section."""
    section_size = _compute_section_size(row_count)
    rank_range = F.col("_slots")
    rank_offset = F.pmod(
        _scatter(df), F.greatest(rank_range[f"own_{metric}"], F.lit(1))
    )
    section = _section_index(
        rank_range[f"{metric}_before"] + rank_offset, F.lit(section_size)
    )
    sectioned_df = df.select(
        "*", rank_range["position"].alias("position"), section.alias("section")
    ).drop("_slots")
    return sectioned_df.repartitionById(
        1 + row_count // section_size, "section"
    ).sortWithinPartitions("section", "position")
