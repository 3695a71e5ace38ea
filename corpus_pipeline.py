"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, including any extra columns. Every stage returns empty output for empty input, and no
stage limits text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rootward.llm import boilerplate, jaccard, packing, quality, recipe
from rootward.llm.corpus import read_corpus
from rootward.scale.scratch import releasing_scratch, create_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard quality filter to each row independently. Null and empty texts are dropped."""
    return quality.filter_documents(docs)


def drop_site_boilerplate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines per source and recompute ``n_chars``. Keeps all rows; null sources form one group."""
    cleaned = boilerplate.drop_boilerplate(
        docs.select("doc_id", "text", F.struct("*").alias("given")), "given.source"
    )
    document = (
        F.col("given")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned.select(document.alias("document")).select("document.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per cluster of exact and near duplicates, keeping the smallest id. Drops null ids."""
    return jaccard.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture weights.

    Null is treated as a regular label, duplicate rows share one sampling decision, and empty texts are dropped.
    """
    return recipe.mix_documents(docs).where("sampled").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its position, token ids and checksum.

    Each document id is packed once. A null text produces only the end-of-text token.
    """
    packed = packing.pack_documents(docs, recipe.training_encoder()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_site_boilerplate),
    ("near_duplicates", keep_one_of_each_class),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    recomputes at most part of one stage. A stage's scratch files are deleted as soon as its output is written.
    """
    docs = read_corpus(spark, sf_dir)
    checkpoint_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        with releasing_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
