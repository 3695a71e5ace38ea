"""Similarity self-join of documents on their word n-grams, using MinHash LSH banding with exact verification.

Candidate pairs are never materialized as rows, since their number is quadratic in the size of a near-duplicate group:

1. Documents with identical words are deduplicated to one representative.
2. The representatives are shuffled on their band hashes. Those that share no bucket need no further processing.
3. The rest are grouped by the smallest id within two bucket hops, and each group is split into blocks of bounded size.
   A pair of blocks that share a bucket forms a tile, so every candidate pair belongs to exactly one tile.
4. A task verifies the candidates in a tile against their full n-gram sets. It returns one row per document, with its
   link count and the smallest document id it is connected to within the tile.
5. The connected components of those rows are the similarity classes.

Before links are counted, each document in a large group is compared with the group's core: the n-grams found in most
of its documents. Documents close enough to the core provably form a clique, so they need no tiles among themselves.
Dropping near duplicates only requires the classes, so the tile count stays linear even for a sparsely linked group.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.llm.components import connected_components
from rootward.llm.corpus import deduplicate_by_id, select_texts_by_id
from rootward.llm.minhash import LshBanding, Shingles
from rootward.llm.workers import Batches, map_batches, map_groups, rebatch
from rootward.scale.scratch import checkpoint
from rootward.scale.skew import skew_join

N_GRAM = 5
THRESHOLD = 0.8
RECALL = 0.99999

# Text bytes per batch, sized so that the n-grams stay in CPU cache while all hash functions are applied.
BATCH_BYTES = 512 * 1024

# Approximate block capacity in n-grams and in documents, whichever limit is reached first.
BLOCK_GRAMS = 400_000
BLOCK_DOCS = 500


def compute_similarity_classes(
    docs: DataFrame,
    n: int = N_GRAM,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Cluster documents by linking pairs whose word ``n``-gram sets have a Jaccard similarity >= ``threshold``.

    Returns one row per document: ``doc_id``; ``class_id``, the smallest id in its connected component; ``n_links``,
    the number of other documents linked to it; and ``n_copies``, the number with identical words, including itself.
    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability.

    Words are compared without normalization, over the full text. Texts with fewer than ``n`` words are linked only if
    their words are identical, so null and empty texts form one class. Rows with a null ``doc_id`` are dropped,
    duplicate ids keep the text that sorts first, and other columns are ignored. Empty input produces empty output.
    """
    texts_df = select_texts_by_id(docs)
    signatures_df = _compute_signatures(
        texts_df, n, LshBanding.for_recall(threshold, recall)
    )
    representatives_df = _select_representatives(signatures_df)
    members_df = _get_bucket_members(representatives_df)
    groups_df = _assign_groups(members_df)
    contents_df = checkpoint(
        _join_contents(groups_df.select("doc_id"), representatives_df, texts_df)
    )
    cliques_df = _find_cliques(
        contents_df, _blocks(groups_df).where(F.col("parts") > 1), n, threshold
    )
    blocks_df = _blocks(_regroup_cliques(groups_df, cliques_df))
    block_pairs_df = _unconnected_block_pairs(_get_bucket_blocks(members_df, blocks_df))
    links = _verify_candidates(
        contents_df.join(blocks_df, "doc_id"), block_pairs_df, n, threshold
    ).unionByName(cliques_df)

    roots = connected_components(_edges(links))
    link_counts_df = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(roots, "node", "left")
    )
    classes_df = representatives_df.join(
        link_counts_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "digest",
        F.coalesce("root", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        "n_copies",
    )
    return skew_join(
        signatures_df.select("doc_id", "digest"), classes_df, "digest"
    ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    n: int = N_GRAM,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Keep the row with the smallest id in each class of :func:`compute_similarity_classes`, with all its columns.

    The first pass verifies the blocks of each large group along a spanning tree, which connects most of the group. The
    second verifies all candidates except those within such a component, where extra links would not change any class.
    """
    texts_df = select_texts_by_id(docs)
    representatives_df = _select_representatives(
        _compute_signatures(texts_df, n, LshBanding.for_recall(threshold, recall))
    )
    members_df = _get_bucket_members(representatives_df)
    groups_df = _assign_groups(members_df)
    contents_df = checkpoint(
        _join_contents(groups_df.select("doc_id"), representatives_df, texts_df)
    )

    def find_edges(
        blocks_df: DataFrame, pair_blocks: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return _edges(
            _verify_candidates(
                contents_df.join(blocks_df, "doc_id"),
                pair_blocks(_get_bucket_blocks(members_df, blocks_df)),
                n,
                threshold,
            )
        )

    components_df = connected_components(
        find_edges(_blocks(groups_df).where(F.col("parts") > 1), _spanning_block_pairs)
    )
    remaining_edges_df = find_edges(
        _blocks(_regroup_large_components(groups_df, components_df)),
        _unconnected_block_pairs,
    )
    duplicate_ids_df = connected_components(
        components_df.unionByName(remaining_edges_df)
    ).select(F.col("node").alias("doc_id"))
    retained_ids_df = representatives_df.select("doc_id").join(
        duplicate_ids_df, "doc_id", "left_anti"
    )
    packed_df = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", F.struct("*").alias("row")
    )
    return packed_df.join(retained_ids_df, "doc_id", "left_semi").select("row.*")


def _compute_signatures(texts_df: DataFrame, n: int, banding: LshBanding) -> DataFrame:
    minhash_fn = partial(_minhash_batches, n=n, banding=banding)
    return checkpoint(
        map_batches(
            texts_df,
            minhash_fn,
            "doc_id long, digest binary, grams long, bands array<long>",
        )
    )


def _minhash_batches(batches: Batches, n: int, banding: LshBanding) -> Batches:
    for docs in rebatch(batches, "text", BATCH_BYTES):
        shingles = Shingles.of(docs["text"], n)
        bands = shingles.band_hashes(banding).ravel()
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "digest": shingles.digests(),
                "grams": np.diff(shingles.offsets),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(docs) + 1) * banding.bands, bands
                ),
            }
        )


def _select_representatives(signatures_df: DataFrame) -> DataFrame:
    """Deduplicate documents with identical words, keeping the smallest id and counting the copies."""
    signature_cols = (F.first(column).alias(column) for column in ("grams", "bands"))
    representatives_df = signatures_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), *signature_cols
    )
    return checkpoint(representatives_df)


def _get_bucket_members(representatives_df: DataFrame) -> DataFrame:
    """Return the members of each bucket with more than one document, with its smallest id as ``leader``."""
    exploded_df = representatives_df.select(
        "doc_id", "grams", F.explode("bands").alias("bucket")
    )
    buckets_df = exploded_df.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_buckets_df = checkpoint(
        buckets_df.where(F.col("leader") < F.col("last")).drop("last")
    )
    return checkpoint(skew_join(exploded_df, shared_buckets_df, "bucket"))


def _assign_groups(members_df: DataFrame) -> DataFrame:
    """Assign each document a group key (``home``) and a ``load``, the fraction of a block that it fills.

    The key is the smallest leader of the document's smallest leader. A large near-duplicate group has many leaders,
    and the second hop avoids fragmenting it into one block per leader, each forming a tile with every other.
    """
    load = F.greatest(F.first("grams") / BLOCK_GRAMS, F.lit(1 / BLOCK_DOCS))
    doc_leaders_df = checkpoint(
        members_df.groupBy("doc_id").agg(
            F.min("leader").alias("leader"), load.alias("load")
        )
    )
    leader_groups_df = doc_leaders_df.select(
        "doc_id", _group_key("leader", connected=False)
    ).toDF("leader", "home")
    return checkpoint(
        skew_join(doc_leaders_df, leader_groups_df, "leader").drop("leader")
    )


def _group_key(id_column: str, connected: bool) -> Column:
    return F.struct(F.col(id_column).alias("id"), F.lit(connected).alias("connected"))


def _regroup_large_components(groups_df: DataFrame, roots: DataFrame) -> DataFrame:
    """Move each component larger than one block into its own group, flagged as ``connected``."""
    with_roots_df = groups_df.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots_df = checkpoint(
        with_roots_df.withColumn("root", F.coalesce("root", "doc_id"))
    )
    large_components_df = (
        with_roots_df.groupBy("root")
        .agg(F.sum("load").alias("total"))
        .where(F.col("total") > 1)
    )
    group_key = F.when(F.col("total").isNull(), F.col("home")).otherwise(
        _group_key("root", connected=True)
    )
    return checkpoint(
        skew_join(with_roots_df, large_components_df, "root", "left").select(
            "doc_id", "load", group_key.alias("home")
        )
    )


def _find_cliques(
    contents_df: DataFrame, blocks_df: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Return each ``node`` close to its group's core, with the clique's smallest id as ``root`` and a ``links`` count.

    The core is computed from the group's first block. Any core yields correct links; a better one skips more tiles.
    """
    assignments_df = blocks_df.select(
        "doc_id", F.col("block.home.id").alias("home"), "block.part"
    )
    docs_df = contents_df.select("doc_id", "n_copies", "text").join(
        assignments_df, "doc_id"
    )
    cores_df = checkpoint(
        map_groups(
            docs_df.where("part = 0"),
            ["home"],
            partial(_core, n=n),
            "home long, core binary",
        )
    )
    replicated_cores_df = skew_join(
        assignments_df.select("home", "part").distinct(), cores_df, "home"
    )
    with_cores_df = docs_df.unionByName(replicated_cores_df, allowMissingColumns=True)
    filter_fn = partial(_close_to_core, n=n, threshold=threshold)
    clique_members_df = checkpoint(
        map_groups(
            with_cores_df,
            ["home", "part"],
            filter_fn,
            "home long, doc_id long, n_copies long",
        )
    )
    sizes_df = clique_members_df.groupBy("home").agg(
        F.min("doc_id").alias("root"), F.sum("n_copies").alias("size")
    )
    link_count = (F.col("size") - F.col("n_copies")).alias("links")
    return skew_join(clique_members_df, sizes_df, "home").select(
        F.col("doc_id").alias("node"), "root", link_count
    )


def _core(block: pa.Table, n: int) -> pa.Table:
    core = Shingles.of(block["text"].combine_chunks(), n).core()
    return pa.table({"home": block["home"][:1], "core": [core.tobytes()]})


def _close_to_core(block: pa.Table, n: int, threshold: float) -> pa.Table:
    docs = block.filter(block["core"].is_null())
    cores = block["core"].drop_null().to_pylist()
    core = np.frombuffer(b"".join(cores), np.uint64)
    is_close = Shingles.of(docs["text"].combine_chunks(), n).close_to(core, threshold)
    return docs.select(["home", "doc_id", "n_copies"]).filter(is_close)


def _regroup_cliques(groups_df: DataFrame, cliques_df: DataFrame) -> DataFrame:
    """Move each clique into its own group, flagged as ``connected``."""
    with_roots_df = groups_df.join(
        cliques_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    group_key = F.when(F.col("root").isNull(), F.col("home")).otherwise(
        _group_key("root", connected=True)
    )
    return checkpoint(with_roots_df.select("doc_id", "load", group_key.alias("home")))


def _blocks(groups_df: DataFrame) -> DataFrame:
    """Assign each document a ``block`` by hash-partitioning its group into as many ``parts`` as its load requires."""
    part_counts_df = groups_df.groupBy("home").agg(F.ceil(F.sum("load")).alias("parts"))
    block = F.struct("home", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    return checkpoint(
        skew_join(groups_df, part_counts_df, "home").select(
            "doc_id", block.alias("block"), "parts"
        )
    )


def _get_bucket_blocks(members_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    return members_df.join(blocks_df, "doc_id").select("bucket", "block").distinct()


def _all_block_pairs(present: DataFrame) -> DataFrame:
    """Self-join on ``bucket`` to pair every ``block`` with itself and with each later block (``other``)."""
    return present.join(present.withColumnRenamed("block", "other"), "bucket").where(
        "block <= other"
    )


def _spanning_block_pairs(present: DataFrame) -> DataFrame:
    """Pair the blocks of each group along a binary tree, and pair different groups only by their first blocks."""
    part = F.col("block.part")
    parent = F.col("block").withField("part", F.shiftright(part, 1))
    tree_edges_df = present.where(part > 0).select("bucket", parent, "block")
    return _all_block_pairs(present.where(part == 0)).union(tree_edges_df)


def _unconnected_block_pairs(present: DataFrame) -> DataFrame:
    """Return all block pairs that share a bucket, except those within a connected group.

    Blocks are joined to groups first, so the excluded pairs are never generated.
    """
    other_blocks_df = present.select("bucket", "block.home", "block").toDF(
        "bucket", "home", "other"
    )
    block_group_pairs_df = present.join(
        other_blocks_df.drop("other").distinct(), "bucket"
    )
    block_group_pairs_df = block_group_pairs_df.where(
        "block.home < home OR (block.home = home AND NOT home.connected)"
    )
    return (
        block_group_pairs_df.join(other_blocks_df, ["bucket", "home"])
        .where("block <= other")
        .drop("home")
    )


def _join_contents(
    ids_df: DataFrame, representatives_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    return ids_df.join(
        representatives_df.select("doc_id", "n_copies", "bands"), "doc_id"
    ).join(texts_df, "doc_id")


def _verify_candidates(
    contents_df: DataFrame, block_pairs_df: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Return one row per tile and linked document (``node``), with its component ``root`` and ``links`` in that tile.

    A tile receives the documents of its one or two blocks (``side`` 0 or 1) that fall in a bucket those blocks share.
    """
    sides = F.posexplode(F.array_distinct(F.array("block", "other"))).alias(
        "side", "block"
    )
    tiles_df = block_pairs_df.groupBy("block", "other").agg(
        F.collect_list("bucket").alias("buckets")
    )
    tiles_df = tiles_df.select(
        F.struct("block", "other").cast("string").alias("tile"), "buckets", sides
    )
    candidates_df = contents_df.join(tiles_df, "block").where(
        F.arrays_overlap("bands", "buckets")
    )
    candidates_df = candidates_df.select(
        "tile", "side", "doc_id", "n_copies", "bands", "text"
    )
    verify_fn = partial(_verify_tile, n=n, threshold=threshold)
    return checkpoint(
        map_groups(
            candidates_df, ["tile"], verify_fn, "node long, root long, links long"
        )
    )


def _edges(links: DataFrame) -> DataFrame:
    return links.where(F.col("root") < F.col("node")).select("node", "root")


def _verify_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    (docs,) = tile.sort_by("side").combine_chunks().to_batches()
    ids = docs["doc_id"].to_numpy()
    left_count = int(np.sum(docs["side"].to_numpy() == 0))
    left = slice(left_count)
    right = slice(left_count % len(docs), None)
    intersection_sizes, union_sizes = Shingles.of(docs["text"], n).overlaps(left, right)
    is_candidate = np.zeros(intersection_sizes.shape, bool)
    for band in docs["bands"].flatten().to_numpy().reshape(len(docs), -1).T:
        is_candidate |= band[left, None] == band[right]

    adjacency = np.zeros((len(docs), len(docs)), bool)
    adjacency[left, right] = is_candidate & (
        intersection_sizes / union_sizes >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ docs["n_copies"].to_numpy()
    return pa.table(
        {"node": ids, "root": _label_components(ids, adjacency), "links": link_counts}
    ).filter(link_counts > 0)


def _label_components(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Label each document with the smallest id in its connected component, using breadth-first search."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
