"""Extract the main text of web pages with a recurrent block labeller, and train that labeller."""

from __future__ import annotations

from functools import partial
from importlib.resources import files
from itertools import batched, compress
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootward.llm.block_features import BlockFeatures
from rootward.llm.block_labeller import BlockLabeller, train
from rootward.llm.corpus import coalesce_empty
from rootward.llm.html_blocks import split_blocks
from rootward.llm.page_layouts import render_synthetic_page
from rootward.llm.workers import Batches, map_batches, rebatch

BATCH_BYTES = 1024 * 1024

# Page count and size limits for the training set, which is sampled by hash. They do not apply to extraction.
MAX_TRAINING_PAGES = 20_000
MAX_TRAINING_PAGE_BYTES = 32 * 1024
PAGES_PER_TRAINING_BATCH = 32

_BLOCK_SEPARATOR = "\n\n"


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Blocks with a main-text probability of at least 0.5 are joined with a blank line. Scripts, styles, comments and
    hidden elements are excluded. Null, empty or textless pages yield an empty string, and malformed HTML is parsed on
    a best-effort basis. Time and memory are linear in page length. Rows are processed independently, so duplicates
    and null ids or URLs pass through. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        coalesce_empty("html").alias("html"),
    )
    extract = partial(_extract_batches, labeller=labeller or load_bundled_labeller())
    return map_batches(html_df, extract, "page_id long, url string, text string")


def extract_batch_texts(htmls: list[str], labeller: BlockLabeller) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [split_blocks(html) for html in htmls]
    non_empty_pages = [page for page in pages if page]
    is_main = (
        labeller.probabilities(BlockFeatures.of(non_empty_pages)) >= 0.5
        if non_empty_pages
        else np.empty(0)
    )
    page_masks = np.split(is_main, np.cumsum([len(page) for page in pages]))
    return [
        _BLOCK_SEPARATOR.join(block.text for block in compress(*page_and_mask))
        for page_and_mask in zip(pages, page_masks)
    ]


def load_bundled_labeller() -> BlockLabeller:
    """Load the bundled labeller, one of several trained on synthetic pages rendered from the sample corpus."""
    with files(__package__).joinpath("block_labeller.npz").open("rb") as model_file:
        return BlockLabeller.load(model_file)


def fit_labeller(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    epochs: int = 7,
    seed: int = 0,
    start: BlockLabeller | None = None,
) -> BlockLabeller:
    """Train on a bounded sample of pages with ``html`` and ground-truth ``text`` (blocks separated by blank lines).

    :param start: a pretrained labeller to fine-tune, such as the bundled one. It is not modified.
    """
    eligible_df = labelled_df.select("html", coalesce_empty("text")).where(
        F.octet_length("html") <= max_page_bytes
    )
    sample = eligible_df.orderBy(F.xxhash64("html")).take(max_pages)
    batches = []
    # Bucket pages by length to speed up training steps and keep long pages from outweighing short ones in a batch.
    for rows in batched(
        sorted(sample, key=lambda row: row.html.count("<p").bit_length()),
        PAGES_PER_TRAINING_BATCH,
    ):
        pages = [
            (blocks, set(text.split(_BLOCK_SEPARATOR)))
            for html, text in rows
            if (blocks := split_blocks(html))
        ]
        if pages:
            labels = np.array(
                [
                    block.text in main_texts
                    for blocks, main_texts in pages
                    for block in blocks
                ],
                np.float32,
            )
            batches.append((BlockFeatures.of([blocks for blocks, _ in pages]), labels))
    if not batches:
        raise ValueError("There is no page with any text to train on.")
    return train(batches, epochs, seed, start)


def synthesize_labelled_pages(
    docs: DataFrame, num_layouts: int = 2, seed: int = 0
) -> DataFrame:
    """Generate labelled pages (``html``, ``text``) by rendering each document as an article in several random layouts."""

    def render_batches(batches: Batches) -> Batches:
        for batch in rebatch(batches, "text", BATCH_BYTES):
            articles = [
                [line for line in text.split("\n") if line.strip()]
                for text in batch["text"].to_pylist()
            ]
            filler_lines = [line for article in articles for line in article]
            pages = [
                render_synthetic_page(
                    article,
                    filler_lines,
                    Random(f"{seed} {layout_index} {article_index} {article[0]}"),
                )
                for article_index, article in enumerate(articles)
                if article
                for layout_index in range(num_layouts)
            ]
            if pages:
                yield pa.record_batch(list(zip(*pages)), ["html", "text"])

    return map_batches(
        docs.select(coalesce_empty("text").alias("text")),
        render_batches,
        "html string, text string",
    )


def _extract_batches(batches: Batches, labeller: BlockLabeller) -> Batches:
    for batch in rebatch(batches, "html", BATCH_BYTES):
        htmls = [
            html.decode(errors="replace")
            for html in batch["html"].cast(pa.large_binary()).to_pylist()
        ]
        yield batch.drop_columns("html").append_column(
            "text", pa.array(extract_batch_texts(htmls, labeller), pa.string())
        )
