"""Remove boilerplate lines that repeat across a site's pages, such as menus, slogans and legal notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rootward.llm.corpus import bind_once
from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import fits_broadcast
from rootward.scale.skew import skew_join

BOILERPLATE_RATIO = 0.02

# On a small site every line exceeds the ratio, so a line must also appear on at least this many pages.
MIN_PAGES = 5

# Inline up to this many boilerplate line hashes in the query to avoid shuffling text. Larger sets fall back to a join.
MAX_SHIPPED_LINES = 50_000

_WHITE_SPACE = " \t\x0b\x0c\r"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without the ``www.`` prefix, or null if it has no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"\A(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of a host's pages and on at least ``min_pages``.

    Text is split on line feeds, and lines are trimmed before comparison. A line counts once per page and is removed
    from every page of that host, including its first occurrence. Blank lines and lines exactly at the ratio are kept.

    All input rows and columns are preserved, regardless of column names, and ``n_lines_dropped`` is added or
    overwritten. Every row counts as a page, including duplicates, rows with a null ``doc_id``, and rows with null or
    empty text, which is left unchanged. Null hosts are grouped together. A page may end up empty. Text length is
    unlimited, and empty input produces empty output.
    """
    keyed_df = pages.select(
        # The id prevents skew from duplicate pages. Rows with the same id, host and text drop the same lines anyway.
        F.struct(
            F.xxhash64("doc_id").alias("id"),
            F.xxhash64(host, F.lit(0), "text").alias("content"),
        ).alias("page"),
        F.array(host).alias("host"),
        F.struct("*").alias("row"),
    )
    lines = F.split("row.text", "\n")
    keyed_df = keyed_df.withColumn("lines", F.transform(lines, _hash_line))
    hashed_df = checkpoint(keyed_df.drop("row"))
    boilerplate_df = checkpoint(_find_frequent_lines(hashed_df, ratio, min_pages))

    if fits_broadcast(boilerplate_df) and boilerplate_df.count() <= MAX_SHIPPED_LINES:
        flagged_df = keyed_df.withColumn(
            "dropped", _find_positions_by_lookup(boilerplate_df)
        )
    else:
        flagged_df = keyed_df.join(
            _find_positions_by_join(hashed_df, boilerplate_df), "page", "left"
        )
    n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
    text = F.when(n_dropped == 0, F.col("row.text")).otherwise(
        bind_once(lines, _concat_remaining_lines)
    )
    cleaned_row = (
        F.col("row").withField("text", text).withField("n_lines_dropped", n_dropped)
    )
    return flagged_df.select(cleaned_row.alias("row")).select("row.*")


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_frequent_lines(
    hashed_df: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host`` and ``line`` hash of each boilerplate line.

    Both counts use map-side partial aggregation, so hot hosts and hot lines do not overload a single task.
    """
    page_lines_df = hashed_df.select(
        "host", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
    )
    line_counts_df = page_lines_df.groupBy("host", "line").agg(
        F.count("*").alias("pages")
    )
    host_counts_df = hashed_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    joined_df = skew_join(
        checkpoint(line_counts_df.where(F.col("pages") >= min_pages)),
        checkpoint(host_counts_df),
        "host",
    )
    return joined_df.where(F.col("pages") / F.col("host_pages") > ratio).select(
        "host", "line"
    )


def _find_positions_by_lookup(boilerplate_df: DataFrame) -> Column:
    """Return the positions of boilerplate in ``lines``. Uses a SQL string to pass all hashes to Spark in one call."""
    hash_literals = (
        ", ".join(
            f"{key}L"
            for (key,) in boilerplate_df.select(F.xxhash64("host", "line")).collect()
        )
        or "NULL"
    )
    positions_sql = f"transform(lines, (line, place) -> if(xxhash64(host, line) IN ({hash_literals}), place, NULL))"
    return F.array_compact(F.expr(positions_sql))


def _find_positions_by_join(
    hashed_df: DataFrame, boilerplate_df: DataFrame
) -> DataFrame:
    """Return each ``page`` that contains boilerplate, with the line positions to remove in ``dropped``."""
    lines_df = hashed_df.select(
        "page", "host", F.posexplode("lines").alias("place", "line")
    )
    matched_df = skew_join(
        lines_df.where(F.col("line").isNotNull()),
        boilerplate_df,
        ["host", "line"],
        "left_semi",
    )
    return matched_df.groupBy("page").agg(F.collect_set("place").alias("dropped"))


def _concat_remaining_lines(lines: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
