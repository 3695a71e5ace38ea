"""On-disk storage for a tokenized corpus, with random access and one Re-Pair compression grammar per shard.

A store is a directory with two Parquet tables:

``shards``
    One row per shard of whole documents, sorted by ``doc_id`` across rows and files. Each row holds the document
    ids and lengths, and the grammar: the left symbol, right symbol and expansion length of every rule, and the
    compressed sequence, each as a byte-shuffled uint32 array.
``parts``
    One row per shard file, with the total token count of all preceding files. This table is written last, so a
    store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rootward.llm.arrays import (
    to_binary_array,
    byte_unshuffle,
    lengths_to_offsets,
    byte_shuffle,
)
from rootward.llm.corpus import select_texts_by_id
from rootward.llm.grammar import Grammar, compress
from rootward.llm.tokenizing import ID_TYPE, DocumentEncoder
from rootward.llm.workers import Batches, map_batches, rebatch
from rootward.scale.sizes import fits_broadcast

SHARD_BYTES = 4 * 1024 * 1024

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARDS_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_rule long, left binary, right binary, lengths binary, sequence binary"
)
_PARTS_SCHEMA = "part int, part_start long"


def write_token_store(
    docs: DataFrame, path: str, encoder: DocumentEncoder, shard_bytes: int = SHARD_BYTES
) -> None:
    """Tokenize the full ``text`` of every document and write a new store. Never overwrites an existing store.

    Documents are added to a shard until it holds ``shard_bytes`` of text, so a very long text produces a larger shard.
    Null or empty text is stored as just the end-of-document id. Rows with a null ``doc_id`` are dropped, rows with the
    same ``doc_id`` are deduplicated to the smallest text, and other columns are ignored. Empty input gives an empty store.
    """
    sorted_docs = (
        select_texts_by_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    to_shards = partial(_compress_partition, encoder=encoder, shard_bytes=shard_bytes)
    shards = map_batches(
        sorted_docs.withColumn("part", F.spark_partition_id()),
        to_shards,
        _SHARDS_SCHEMA,
    )
    # Rows are several megabytes each, so the Parquet writer must check its buffer size after every row.
    shards.write.option("parquet.page.size.row.check.min", 1).parquet(
        f"{path}/shards", compression="zstd"
    )

    written_shards = docs.sparkSession.read.schema(_SHARDS_SCHEMA).parquet(
        f"{path}/shards"
    )
    part_sizes = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian uint32 values.
    """
    return map_batches(
        _read_shards(spark, path),
        _decode_documents,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the corpus tokens in ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard.

    Only the overlapping shards are decoded, and only the rules that overlap the range are expanded.
    """

    def decode(batches: Batches) -> Batches:
        for shard, grammar in _iter_grammars(batches):
            ids = grammar.decode(start - shard["start"], stop - shard["start"])
            yield pa.record_batch(
                {"start": [max(start, shard["start"])], "ids": [ids.tobytes()]}
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    shards = _read_shards(spark, path).where(overlaps)
    # Filter on a stored column so that predicate pushdown can skip all other files.
    min_part, max_part = shards.agg(F.min("part"), F.max("part")).first()
    return map_batches(
        shards.where(F.col("part").between(min_part, max_part)),
        decode,
        "start long, ids binary",
    )


def _compress_partition(
    batches: Batches, encoder: DocumentEncoder, shard_bytes: int
) -> Batches:
    start = 0
    for docs in rebatch(batches, "text", shard_bytes):
        ids, offsets = encoder.encode(docs["text"])
        grammar = compress(ids)
        shard = {
            "part": docs["part"][:1],
            "start_in_part": [start],
            "n_tokens": [len(ids)],
            "doc_ids": [docs["doc_id"].to_numpy()],
            "doc_tokens": [np.diff(offsets)],
            "first_rule": [grammar.first_rule],
        }
        yield pa.record_batch(
            shard
            | {name: [byte_shuffle(getattr(grammar, name))] for name in _GRAMMAR_ARRAYS}
        )
        start += len(ids)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    shards_with_offsets = shards.join(
        F.broadcast(parts) if fits_broadcast(parts) else parts, "part"
    )
    return shards_with_offsets.withColumn(
        "start", F.col("part_start") + F.col("start_in_part")
    )


def _iter_grammars(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar(
                shard["first_rule"],
                *(byte_unshuffle(shard[name], ID_TYPE) for name in _GRAMMAR_ARRAYS),
            )


def _decode_documents(batches: Batches) -> Batches:
    for shard, grammar in _iter_grammars(batches):
        offsets = lengths_to_offsets(np.array(shard["doc_tokens"]))
        yield pa.record_batch(
            {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + offsets[:-1],
                "n_tokens": shard["doc_tokens"],
                "ids": to_binary_array(grammar.decode(), offsets),
            }
        )
