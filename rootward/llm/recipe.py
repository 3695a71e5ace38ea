"""Production settings shared by the corpus reports and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rootward.llm.mixing import (
    TemperatureTarget,
    lexical_topic,
    sample_mixture,
    word_count,
)
from rootward.llm.tokenizing import DocumentEncoder, get_tokenizer_path

# Temperature sampling: weight sources and topics by the square root of their size, and flatten languages slightly less.
TARGETS = {
    "source": TemperatureTarget(0.5),
    "lang": TemperatureTarget(0.7),
    "topic": TemperatureTarget(0.5),
}
NUM_TOPICS = 8

# The sampler can only downsample. Keeping half of the tokens leaves room to double the share of rare groups.
TOKEN_SHARE = 0.5


def mix_documents(docs: DataFrame) -> DataFrame:
    """Run :func:`~rootward.llm.mixing.sample_mixture` with the production targets, word counts and lexical topics."""
    return sample_mixture(
        docs,
        TARGETS,
        word_count("text"),
        TOKEN_SHARE,
        {"topic": lexical_topic("text", NUM_TOPICS)},
    )


def archive_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Return the encoder used for token stores."""
    return DocumentEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )


def training_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Return the encoder used for training sequences."""
    return DocumentEncoder.from_file(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
