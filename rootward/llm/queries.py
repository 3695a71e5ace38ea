"""Corpus reports. Each runs one operator with production settings on a full table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootward.llm import (
    best_two_fit,
    boilerplate,
    jaccard,
    packing,
    quality,
    recipe,
    substrings,
    token_store,
)
from rootward.llm.clustering import cluster_vectors
from rootward.llm.corpus import read_corpus
from rootward.llm.main_text import extract_main_text
from rootward.llm.top_k import quantize, top_k
from rootward.scale.scratch import checkpoint, create_scratch_dir


def token_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token store, read them back, and return each one's offset and checksum."""
    path = create_scratch_dir(spark)
    token_store.write_token_store(
        read_corpus(spark, data_dir), path, recipe.archive_encoder()
    )
    stored_df = token_store.read_documents(spark, path)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def threshold_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, quantized to 10 bits of precision."""
    vectors_df = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_k(vectors_df.where(F.col("vec_id") % 100 == 0), vectors_df, k=10)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, ads, comments and other boilerplate."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first, and return each document's word counts and cleaned-text hash."""
    deduplicated_df = substrings.remove_duplicate_substrings(
        read_corpus(spark, data_dir)
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove site-level boilerplate lines from each document, using ``source`` as the site key."""
    cleaned_df = boilerplate.drop_boilerplate(read_corpus(spark, data_dir), "source")
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in a mixture balanced by source, language and topic."""
    mixture_df = recipe.mix_documents(read_corpus(spark, data_dir))
    return mixture_df.select(
        "document.doc_id", "cell.*", "n_tokens", "probability", "sampled"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and policy result.

    For a document rejected by exactly one rule, ``kept_without_rule`` is the number of additional documents that
    would pass if that rule were disabled.
    """
    metrics_df = checkpoint(
        quality.compute_quality_metrics(read_corpus(spark, data_dir))
    )
    ablations_df = quality.compute_rule_ablations(metrics_df).select(
        "mask", F.col("decided_docs").alias("kept_without_rule")
    )
    is_sole_failure = F.col("failure_bits").bitwiseAND(
        quality.STANDARD_POLICY.mask
    ) == F.col("mask")
    results_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.passes_policy(quality.BASE_POLICY)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    other_cols = [column for column in results_df.columns if column not in leading_cols]
    return results_df.join(F.broadcast(ablations_df), is_sole_failure, "left").select(
        *leading_cols, *other_cols, "kept_without_rule"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each chunk's position and checksum."""
    chunks_df = packing.chunk_documents(
        read_corpus(spark, data_dir), recipe.training_encoder()
    )
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.place_pieces(checksums_df)


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count, at Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard.compute_similarity_classes(read_corpus(spark, data_dir))


def best_two_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, splitting only longer ones, and return each chunk's checksum."""
    chunks_df = best_two_fit.split_documents(
        read_corpus(spark, data_dir), recipe.training_encoder()
    )
    return best_two_fit.assign_pieces_to_sequences(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def ptolemaic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the embeddings (k=16, 3 iterations, 6-bit precision) and return assignments with inertias."""
    vectors_df = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    result = cluster_vectors(vectors_df, dimensions=64, k=16, rounds=3, seed=1)
    cluster_stats_df = result.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        result.clusters.select(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    enriched_df = result.assignments.join(F.broadcast(cluster_stats_df), "cluster")
    return enriched_df.select(
        "vec_id", "cluster", "distance", *cluster_stats_df.columns[1:], "measured"
    )
