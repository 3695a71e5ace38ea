"""Change data capture for hierarchies: change feeds, version history and incremental path updates.

A change record holds the full new state of one ``id`` (``name``, ``parentid``, or ``deleted``) as of the date
``effective_on``. The latest change for an id is the one with the greatest ``(effective_on, change_id)``,
so duplicate and out-of-order records do not affect the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootward.functions.paths import PATH_COLUMN, parent_of
from rootward.functions.values import is_valid_on
from rootward.operators.paths import closure
from rootward.operators.rollup import DEFAULT_JOIN_KEY, Measures, own_totals, sums
from rootward.operators.traversal import extend_paths
from rootward.operators.tree import deduplicate_nodes
from rootward.operators.walk import edge_col, traverse
from rootward.scale.scratch import checkpoint, checkpoint_observing, union_all
from rootward.scale.sizes import measured, materialize_if_needed
from rootward.scale.skew import skew_join

STATE_COLUMNS = ("effective_on", "change_id", "name", "parentid", "deleted")


def initial_states(nodes: DataFrame) -> DataFrame:
    """Convert an adjacency list to one change record per id that sorts before any other change."""
    return deduplicate_nodes(nodes.select("id", "name", "parentid")).select(
        "id",
        F.lit(None).cast("date").alias("effective_on"),
        F.lit(None).cast("long").alias("change_id"),
        "name",
        "parentid",
        F.lit(False).alias("deleted"),
    )


def latest_states(changes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest change per id. Tombstones are kept so that a late-arriving older change cannot restore the id."""
    latest = changes.groupBy("id").agg(
        F.max(F.struct(*STATE_COLUMNS)).alias("_latest"), *aggregates
    )
    return latest.select("id", "_latest.*", *latest.columns[2:])


def newer_states(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per id if the id is new or the change is newer than its row in ``states``."""
    current = states.select("id", F.struct(*STATE_COLUMNS).alias("_held"))
    incoming = latest_states(changes).join(current, "id", "left")
    return incoming.where(
        F.coalesce(F.struct(*STATE_COLUMNS) > F.col("_held"), F.lit(True))
    ).drop("_held")


def active_nodes(states: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the adjacency list of the ids that are not deleted."""
    return states.where(~F.col("deleted")).select(
        "id", "name", "parentid", *extra_columns
    )


def apply_changes(nodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to an adjacency list. Deletes do not cascade, so children of a deleted id become orphans."""
    return active_nodes(
        latest_states(
            initial_states(nodes).unionByName(changes.select("id", *STATE_COLUMNS))
        )
    )


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ids that were added, removed, moved or renamed between two adjacency lists."""
    return _diff_unique_nodes(
        *(
            deduplicate_nodes(nodes.select("id", "name", "parentid"))
            for nodes in (old, new)
        )
    )


def build_history(
    nodes: DataFrame,
    changes: DataFrame,
    tracked: tuple[str, ...] = ("name", "parentid"),
) -> DataFrame:
    """Build an SCD Type 2 history: one row per id and contiguous period in which it exists with the same ``tracked`` values.

    ``valid_from`` is inclusive and ``valid_to`` exclusive; null means unbounded. Changes are first deduplicated to
    one per id and day, so even a hot id's window partition is bounded by the number of days.
    """
    events = initial_states(nodes).unionByName(changes.select("id", *STATE_COLUMNS))
    state = F.when(~F.col("deleted"), F.struct(*tracked))
    daily_states = events.groupBy("id", F.col("effective_on").alias("valid_from")).agg(
        F.max(F.struct("change_id", state.alias("state")))["state"].alias("state")
    )
    window = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    return (
        daily_states.withColumn("before", F.lag("state").over(window))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .where(F.col("state").isNotNull())
        .select("id", "valid_from", "valid_to", "state.*")
    )


def as_of(versions: DataFrame, day: date) -> DataFrame:
    """Return the adjacency list as of ``day`` from the output of :func:`build_history`."""
    return versions.where(is_valid_on(F.lit(day))).drop("valid_from", "valid_to")


def build_temporal_paths(versions: DataFrame) -> DataFrame:
    """Return every historical path in the output of :func:`build_history`, with its validity period.

    A single traversal covers all dates, because each step intersects the validity periods. It cannot enter a
    cycle, because an id has only one parent on any given day.
    """
    versions = materialize_if_needed(
        versions.select("id", "parentid", "valid_from", "valid_to")
    )
    roots = (
        versions.where(F.col("parentid").isNull())
        .drop("parentid")
        .withColumn(PATH_COLUMN, F.array("id"))
    )
    start = F.greatest("valid_from", edge_col("valid_from"))
    end = F.least("valid_to", edge_col("valid_to"))
    updates = {
        "id": edge_col("id"),
        "valid_from": start,
        "valid_to": end,
        PATH_COLUMN: F.concat(PATH_COLUMN, F.array(edge_col("id"))),
    }
    overlaps = F.coalesce(start < end, F.lit(True))
    return traverse(
        roots, versions, at="id", source="parentid", advance=updates, where=overlaps
    )


def rollup_as_posted(
    versions: DataFrame,
    facts: DataFrame,
    measures: Measures,
    key: str = DEFAULT_JOIN_KEY,
    date_column: str = "date",
) -> DataFrame:
    """Roll up each dated fact using the hierarchy that was valid on its date."""
    daily_totals = own_totals(
        facts.where(F.col(date_column).isNotNull()), measures, key, [date_column]
    )
    with_paths = daily_totals.join(build_temporal_paths(versions), "id").where(
        is_valid_on(F.col(date_column))
    )
    path_totals = with_paths.groupBy("id", PATH_COLUMN).agg(*sums(measures))
    return closure(path_totals).groupBy("ancestor_id").agg(*sums(measures))


def changed_paths(
    tree: DataFrame, nodes: DataFrame, touched_ids: DataFrame
) -> DataFrame:
    """Compute the incremental updates that sync ``tree`` with ``nodes``.

    ``nodes`` must have unique ids and differ from the tree's nodes only at ``touched_ids``. Returns one row per id
    whose name or path changes, with its ``name``, new path and previous path (``before``); a missing path is null.
    Both inputs are only filtered, and only the subtrees below the touched ids are traversed.
    """
    touched_ids = checkpoint(touched_ids.select("id").distinct())
    old_nodes = _filter_by_ids(tree, touched_ids).select(
        "id", "name", parent_of().alias("parentid")
    )
    differences = checkpoint(
        _diff_unique_nodes(old_nodes, _filter_by_ids(nodes, touched_ids))
    )
    stale_paths = _find_stale_paths(tree, differences)

    upserts = differences.where(F.col("change") != "removed").select(
        "id", "new_name", "new_parentid"
    )
    stale_descendants = stale_paths.join(differences, "id", "left_anti").select(
        "id", "name", parent_of().alias("parentid")
    )
    affected = checkpoint(
        stale_descendants.union(upserts).union(
            _find_detached_descendants(nodes, differences)
        )
    )
    valid_parents = _filter_by_ids(
        tree, affected.select(F.col("parentid").alias("id"))
    ).join(stale_paths, "id", "left_anti")
    seed_paths = skew_join(
        affected,
        checkpoint(valid_parents.select(F.col("id").alias("parentid"), PATH_COLUMN)),
        "parentid",
    )
    seed_paths = seed_paths.select(
        "id", "name", F.concat(PATH_COLUMN, F.array("id")).alias(PATH_COLUMN)
    )
    seed_paths = seed_paths.union(
        affected.where(F.col("parentid").isNull()).select("id", "name", F.array("id"))
    )

    joined = extend_paths(seed_paths, affected).join(
        stale_paths.toDF("id", "old_name", "before"), "id", "full"
    )
    is_unchanged = F.col(PATH_COLUMN).eqNullSafe(F.col("before")) & F.col(
        "name"
    ).eqNullSafe(F.col("old_name"))
    return checkpoint(joined.where(~is_unchanged).drop("old_name"))


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return skew_join(df, measured(ids.select("id")), "id", "left_semi")


def _find_stale_paths(tree: DataFrame, differences: DataFrame) -> DataFrame:
    """Return the paths of all changed ids, plus all paths through a removed or moved id."""
    moved_or_removed = differences.where(
        ~F.col("change").isin("added", "renamed")
    ).select(F.col("id").alias("ancestor_id"))
    ids = differences.select("id")
    if not moved_or_removed.isEmpty():
        ids = ids.union(
            skew_join(
                closure(tree.select("id", PATH_COLUMN)),
                moved_or_removed,
                "ancestor_id",
                "left_semi",
            ).select("id")
        )
    return checkpoint(_filter_by_ids(tree.select("id", "name", PATH_COLUMN), ids))


def _find_detached_descendants(nodes: DataFrame, differences: DataFrame) -> DataFrame:
    """Return the unchanged descendants of changed nodes that had no path. They were also detached and may now be reachable.

    Each node has one parent, so any cycle leads back to a changed node, where the breadth-first search stops.
    """
    frontier = differences.where(F.col("change") == "added")
    levels = []
    while True:
        children = skew_join(
            nodes,
            frontier.select(F.col("id").alias("parentid")),
            "parentid",
            "left_semi",
        )
        frontier, metrics = checkpoint_observing(
            children.join(differences, "id", "left_anti"), rows=F.count("*")
        )
        levels.append(frontier.select("id", "name", "parentid"))
        if not metrics.get("rows"):
            return union_all(levels)


def _diff_unique_nodes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute :func:`diff` for adjacency lists that are already deduplicated by id."""
    is_moved = ~F.col("old.parentid").eqNullSafe(F.col("new.parentid"))
    is_renamed = ~F.col("old.name").eqNullSafe(F.col("new.name"))
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(is_moved & is_renamed, "moved_and_renamed")
        .when(is_moved, "moved")
        .when(is_renamed, "renamed")
    )
    attributes = F.struct("name", "parentid")
    joined = old.select("id", attributes.alias("old")).join(
        new.select("id", attributes.alias("new")), "id", "full"
    )
    value_columns = (
        F.col(f"{side}.{field}").alias(f"{side}_{field}")
        for field in ("name", "parentid")
        for side in ("old", "new")
    )
    return joined.select("id", change_type.alias("change"), *value_columns).where(
        F.col("change").isNotNull()
    )
