"""Suggest parents for detached branches of the cost center tree.

A fuzzy match on a mistyped parent id is the strongest evidence. The fallback uses the terms in the branch's
names and posting descriptions. Each term maps to the deepest attached group that has a majority of the term's
occurrences below it. Each occurrence in the branch is a vote for that group, and the suggestion is the deepest
group with a majority of the votes at or below it. Weak evidence therefore yields a high-level group rather
than a specific guess. No pairwise comparison of branches and groups is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rootward.analytics.quality import fuzzy_match_ids, find_orphan_rows
from rootward.functions.paths import PATH_COLUMN, parent_path
from rootward.functions.text import words
from rootward.operators.climb import LOOP, MISSING_PARENT, climb
from rootward.operators.loops import loop_members
from rootward.operators.paths import closure
from rootward.operators.traversal import build_paths
from rootward.operators.tree import deduplicate_nodes
from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import measured, choose_partition_count, materialize_if_needed
from rootward.scale.skew import SALT, HotKeys, skew_join

# Smoothing pseudocounts added to the term and vote totals, so that one or two observations do not give high support.
DOUBTFUL_USES, DOUBTFUL_VOTES = 4, 1

# A term that maps to a root is generic, so it is down-weighted to matter only when there is no other evidence.
GENERIC_TERM_WEIGHT = 0.01

# Each key's weights are aggregated in this many buckets. A subtree rooted at this level falls entirely in one bucket.
_PARTS, _PART_LEVEL = 16, 3

# Rough estimates, used only to choose partition counts.
_WORDS_PER_TEXT, _LEVELS_PER_PATH = 4, 6


def suggest_parents(nodes: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row per detached branch, keyed by its root: the id with a missing parent, or a cycle's smallest id.

    ``suggested_parentid`` is an attached id and ``basis`` is the method that found it: ``similar_id`` or
    ``similar_words``. The word-based match is always reported as ``similar_group_id``, with its share of
    the votes as ``support``.
    """
    nodes = materialize_if_needed(
        deduplicate_nodes(nodes.select("id", "name", "parentid"))
    )
    tree = build_paths(nodes.drop("name"))
    detached = checkpoint(nodes.join(tree, "id", "left_anti"))
    members = _assign_branches(detached)
    similar_groups = _find_similar_groups(
        tree, members.select("id", "top_id"), _texts(nodes, costs)
    )
    branch_sizes = members.groupBy("top_id").agg(F.count("*").alias("costcenters"))
    branch_roots = fuzzy_match_ids(
        members.where(F.col("cause").isNotNull()), "old_parentid", tree.select("id")
    )
    id_match = F.col("suggested_id")
    word_match = F.col("similar_group_id")
    return (
        branch_roots.join(branch_sizes, "top_id")
        .join(similar_groups, "top_id", "left")
        .select(
            "id",
            "name",
            F.col("old_parentid").alias("parentid"),
            "cause",
            "costcenters",
            F.coalesce(id_match, word_match).alias("suggested_parentid"),
            F.when(id_match.isNotNull(), "similar_id")
            .when(word_match.isNotNull(), "similar_words")
            .alias("basis"),
            "similar_group_id",
            "support",
        )
    )


def _assign_branches(detached: DataFrame) -> DataFrame:
    """Label each detached node with its branch root as ``top_id``. Only branch roots have a ``cause``."""
    orphans = find_orphan_rows(detached).select(
        "id", F.lit(MISSING_PARENT).alias("cause")
    )
    cycle_roots = (
        loop_members(detached)
        .where(F.col("id") == F.col("loop_id"))
        .select("id", F.lit(LOOP).alias("cause"))
    )
    forest = detached.join(orphans.unionByName(cycle_roots), "id", "left").withColumns(
        {
            "old_parentid": F.col("parentid"),
            "parentid": F.when(F.col("cause").isNull(), F.col("parentid")),
        }
    )
    return climb(forest)


def _texts(nodes: DataFrame, costs: DataFrame) -> DataFrame:
    """Union node names and posting descriptions into ``id``, ``text`` and ``is_name`` columns."""
    names = nodes.select(
        "id", F.col("name").alias("text"), F.lit(True).alias("is_name")
    )
    return names.union(
        materialize_if_needed(costs.select("costcenterid", "description")).withColumn(
            "is_name", F.lit(False)
        )
    )


def _term_counts(texts: DataFrame) -> DataFrame:
    """Count each ``term`` per ``id``. An empty token is added to every name so each branch gets at least one vote.

    Hot ids are salted across several tasks, so they have one row per term and salt value.
    """
    hot_keys = HotKeys(texts, texts.select("id").schema)
    salted = hot_keys.scatter(texts).repartition(
        choose_partition_count(texts, _WORDS_PER_TEXT), "id", SALT
    )
    tokens = F.concat(
        words("text"), F.when(F.col("is_name"), F.array(F.lit(""))).otherwise(F.array())
    )
    term = F.concat(F.when(F.col("is_name"), "name:").otherwise(""), "word").alias(
        "term"
    )
    exploded = salted.withColumn("word", F.explode(tokens))
    return (
        exploded.groupBy("id", SALT, term).agg(F.count("*").alias("weight")).drop(SALT)
    )


def _find_similar_groups(
    tree: DataFrame, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``similar_group_id`` chosen by term voting for each ``top_id``, with its ``support``."""
    counts = checkpoint(_term_counts(texts))
    branch_terms = checkpoint(
        skew_join(counts, members, "id")
        .groupBy("top_id", "term")
        .agg(F.sum("weight").alias("count"))
    )
    relevant_counts = skew_join(
        counts, measured(branch_terms.select("term").distinct()), "term", "left_semi"
    )
    term_paths = skew_join(
        tree.select("id", parent_path().alias(PATH_COLUMN)), relevant_counts, "id"
    )
    term_groups = _deepest_majority_node(
        term_paths,
        "term",
        DOUBTFUL_USES,
        choose_partition_count(counts, _LEVELS_PER_PATH),
    )
    weight = F.col("count") * F.when(F.col("level") > 1, 1.0).otherwise(
        GENERIC_TERM_WEIGHT
    )
    votes = (
        skew_join(branch_terms, term_groups, "term")
        .groupBy("top_id", "id")
        .agg(F.sum(weight).alias("weight"))
    )
    vote_paths = skew_join(tree.select("id", PATH_COLUMN), votes, "id")
    matches = _deepest_majority_node(
        vote_paths,
        "top_id",
        DOUBTFUL_VOTES,
        choose_partition_count(branch_terms, _LEVELS_PER_PATH),
    )
    return matches.select("top_id", F.col("id").alias("similar_group_id"), "support")


def _deepest_majority_node(
    votes: DataFrame, key: str, doubt: float, tasks: int
) -> DataFrame:
    """Return, per ``key``, the deepest ``id`` on its paths with over half of its total ``weight``.

    ``doubt`` is a pseudocount added to the total. Without a majority, the highest-weighted root is returned.
    """
    per_level = (
        _majority_candidates(votes, key, tasks)
        .repartition(tasks, key)
        .groupBy(key, "level", "id")
        .agg(F.sum("weight").alias("weight"), F.sum("all").alias("all"))
        .groupBy(key, "level")
        .agg(F.max(F.struct("weight", "id")).alias("best"), F.sum("all").alias("all"))
    )
    support = F.col("best.weight") / (
        F.max("all").over(Window.partitionBy(key)) + doubt
    )
    return (
        per_level.select(key, "level", "best.id", support.alias("support"))
        .where((F.col("support") > 0.5) | (F.col("level") == 1))
        .groupBy(key)
        .agg(F.max(F.struct("level", "id", "support")).alias("deepest"))
        .select(key, "deepest.*")
    )


def _majority_candidates(votes: DataFrame, key: str, tasks: int) -> DataFrame:
    """Return candidates for the highest-weighted id per ``key`` and ``level``, pre-aggregated by bucket.

    ``weight`` is the candidate's weight in the bucket and ``all`` also includes the ids pruned in its favor.
    Ids on the top levels span several buckets, so all their partial sums are kept. Any deeper id is fully
    aggregated within one bucket, so only the highest-weighted id per level needs to be shuffled.
    """
    bucket = F.pmod(
        F.xxhash64(F.slice(PATH_COLUMN, 1, _PART_LEVEL)), F.lit(_PARTS)
    ).alias("part")
    bucketed = votes.select(key, bucket, PATH_COLUMN, "weight").repartition(
        tasks, key, "part"
    )
    cross_bucket_id = F.when(F.col("level") < _PART_LEVEL, F.col("id")).alias(
        "incomplete"
    )
    return (
        closure(bucketed)
        .groupBy(key, "part", "level", F.col("ancestor_id").alias("id"))
        .agg(F.sum("weight").alias("weight"))
        .groupBy(key, "part", "level", cross_bucket_id)
        .agg(
            F.max(F.struct("weight", "id")).alias("best"), F.sum("weight").alias("all")
        )
        .select(key, "level", "best.*", "all")
    )
