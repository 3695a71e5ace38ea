"""Detect each file's license from its own text, falling back to the license file in its nearest ancestor directory.

Passages of legal text are matched to templates by the cosine similarity of their unigram and bigram TF-IDF vectors.
The vectors are stored as sparse tables, so similarity is computed with a join on the term. IDF is based on the number
of licenses that use a term, so the license detected in a file does not depend on the rest of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rootward.llm.license_templates import (
    TAG,
    LicenseTemplate,
    build_standard_templates,
)
from rootward.scale.scratch import checkpoint
from rootward.scale.sizes import get_shuffle_partitions
from rootward.scale.skew import skew_join

MIN_COSINE = 0.7

# SPDX value for a license file whose terms are not recognized.
UNRECOGNISED = "NOASSERTION"

# Match license file names such as COPYING, LICENSE-2.0.txt, LICENSE.MIT and MIT-LICENSE, but not license.py.
_LICENSE_FAMILIES = "mit|bsd|isc|apache|[al]?gpl|mpl"
_LICENSE_FILE_PATTERN = rf"((?i:(\A|/)(({_LICENSE_FAMILIES})[^/]*[-_.])?((un)?licen[sc]e|copying|copyright))|[-_.]LICEN[SC]E)([-_.][^/]*)?\z"
_CODE_FILE_PATTERN = rf"\.(?!(txt|md|markdown|rst|lesser|lib|licen[sc]e|({_LICENSE_FAMILIES})v?[0-9]*)\z)[a-z][a-z0-9]*\z"

_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t]*(\(*[\w.-]*\w\+?\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.-]*\w\+?\)*)*+)"
_LICENSE_KEYWORD_PATTERN = r"licen[sc]|copyright|rights reserved|permission|redistribut|public domain|creative commons|cc[ -]by|cc ?0"

# Short passages start at each sentence with a license keyword and span this many sentences or lines of legal text.
# Long passages grow by 1.5x until they fit the longest template, and use a stride of one eighth of their length.
_SHORT_PASSAGE_LENGTHS = (1, 2, 4, 6, 9, 13, 20)

_BASE_WEIGHT = 0.1


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each file from its ``doc_id``, slash-separated ``path`` and ``text``.

    Returns one row per input row: ``doc_id``, ``path``, the license ``detected`` anywhere in the full text, its
    ``cosine`` similarity, the effective ``license``, and the ``inherited_from`` directory if none was detected.
    A license file that matches no template counts as ``NOASSERTION`` and still overrides those in parent directories.

    An ``SPDX-License-Identifier`` tag is exact, so it is used verbatim with cosine 1 and overrides any text match.
    A full license text outranks a notice. If a file has several, the first wins, since licenses of bundled code come
    later. Similarity ties and multiple license files in a directory are resolved by best match, then smallest SPDX id.
    Null or empty text has no detected license, and a null path inherits none. Duplicate rows and null ids each get
    their own result. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    templates_df = _tokenize_templates(files, templates or build_standard_templates())
    template_words = [words for (words,) in templates_df.select("words").collect()]
    vocabulary = sorted(set().union(*template_words))
    dir_parts = F.filter(
        F.split(F.regexp_replace("path", r"[^/]*\z", ""), "/"),
        lambda name: ~name.isin("", "."),
    )
    parsed_df = files.select(
        "doc_id",
        "path",
        F.array_join(dir_parts, "/").alias("directory"),
        F.when(
            F.lower("text").rlike(_LICENSE_KEYWORD_PATTERN),
            _extract_legal_sentences("text", vocabulary),
        ).alias("sentences"),
        F.regexp_substr("text", F.lit(_SPDX_TAG_PATTERN)).alias("tag"),
    )
    parsed_df = checkpoint(
        parsed_df.withColumn("wording", F.xxhash64(F.array_join("sentences", "\n")))
    )
    # Deduplicate before scoring: most files reuse a few legal texts, and texts differing by a name share most passages.
    passages_df = checkpoint(
        _build_passages(
            parsed_df.select("wording", "sentences").dropna().distinct(), template_words
        )
    )
    nearest_df = checkpoint(
        _find_nearest_templates(
            passages_df.select("passage", "words").distinct(), templates_df, min_cosine
        )
    )
    matches_df = checkpoint(
        _select_best_matches(
            skew_join(passages_df.drop("words"), nearest_df, "passage")
        )
    )
    tag_license = F.regexp_extract("tag", _SPDX_TAG_PATTERN, 1).alias("license")
    tag_match = F.when(
        F.isnotnull("tag"),
        F.struct(
            F.lit(-TAG).alias("order"), F.lit(-1.0).alias("distance"), tag_license
        ),
    )
    scanned_df = skew_join(parsed_df.drop("sentences"), matches_df, "wording", "left")
    scanned_df = checkpoint(
        scanned_df.withColumn("match", F.coalesce(tag_match, "match"))
    )

    return skew_join(
        scanned_df,
        checkpoint(_resolve_inherited_licenses(scanned_df)),
        "directory",
        "left",
    ).select(
        "doc_id",
        "path",
        F.col("match.license").alias("detected"),
        (-F.col("match.distance")).alias("cosine"),
        F.coalesce("match.license", "inherited").alias("license"),
        F.when(F.col("match").isNull(), F.col("ancestor")).alias("inherited_from"),
    )


def _words(text: Column | str) -> Column:
    """Tokenize into normalized lowercase words and version numbers: ``Licence v3.0`` becomes ``license 3``."""
    normalized = F.regexp_replace(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        r"v(?=\d)|(?<=\d)\.0\b",
        " ",
    )
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)


def _tokenize_templates(
    files: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    table = pa.Table.from_pylist(
        [
            {"template": index, **template._asdict()}
            for index, template in enumerate(templates)
        ]
    )
    return (
        files.sparkSession.createDataFrame(table)
        .coalesce(1)
        .withColumn("words", _words("text"))
        .drop("text")
    )


def _extract_legal_sentences(text_col: str, vocabulary: list[str]) -> Column:
    """Return the sentences and lines that contain a license keyword or mostly template words, without punctuation."""

    def is_legal_text(words: Column) -> Column:
        in_vocab_count = F.size(F.filter(words, lambda word: word.isin(vocabulary)))
        return (3 * in_vocab_count > 2 * F.size(words)) | F.array_join(
            words, " "
        ).rlike(_LICENSE_KEYWORD_PATTERN)

    sentences = F.transform(
        F.split(text_col, r"\n|(?<=[.;])[ \t]+(?=\p{Lu})"),
        lambda sentence: _words(sentence),
    )
    return F.transform(
        F.filter(sentences, is_legal_text), lambda words: F.array_join(words, " ")
    )


def _build_passages(
    legal_texts_df: DataFrame, template_words: list[list[str]]
) -> DataFrame:
    """Return one row per passage of each legal text: ``passage`` hash, ``words`` and sentence range ``[start, stop)``."""
    passages_df = (
        _build_short_passages(legal_texts_df)
        .union(_build_long_passages(legal_texts_df, template_words))
        .toDF("wording", "start", "run")
    )
    text = F.array_join("run", " ")
    return passages_df.select(
        "wording",
        "start",
        (F.col("start") + F.size("run")).alias("stop"),
        F.xxhash64(text).alias("passage"),
        F.split(text, " ").alias("words"),
    )


def _build_short_passages(legal_texts_df: DataFrame) -> DataFrame:
    def slice_from_keyword(sentence: Column, index: Column) -> Column:
        return F.when(
            sentence.rlike(_LICENSE_KEYWORD_PATTERN),
            F.slice("sentences", index + 1, max(_SHORT_PASSAGE_LENGTHS)),
        )

    spans_df = legal_texts_df.select(
        "wording",
        F.posexplode(F.transform("sentences", slice_from_keyword)).alias(
            "start", "run"
        ),
    ).dropna()
    lengths = F.array_distinct(
        F.array(
            *(
                F.least(F.size("run"), F.lit(length))
                for length in _SHORT_PASSAGE_LENGTHS
            )
        )
    )
    return spans_df.withColumn("length", F.explode(lengths)).select(
        "wording", "start", F.slice("run", 1, F.col("length"))
    )


def _build_long_passages(
    legal_texts_df: DataFrame, template_words: list[list[str]]
) -> DataFrame:
    """Build sliding windows long enough for any template, even at one word per line. Shorter texts are also used whole.

    Windows start at a fixed stride, and also at the first occurrence of each long template's opening words.
    """
    lengths = [max(_SHORT_PASSAGE_LENGTHS) * 3 // 2]
    while lengths[-1] < max(map(len, template_words)):
        lengths.append(lengths[-1] * 3 // 2)
    length = F.col("length")
    num_sentences = F.size("sentences")
    stride = F.shiftright(length, 3)
    starts = F.sequence(
        F.lit(0),
        F.when(num_sentences > length, num_sentences - length + stride - 1).otherwise(
            0
        ),
        stride,
    )
    template_prefixes = F.lit(
        sorted(
            {
                " ".join(words[:3])
                for words in template_words
                if len(words) > max(_SHORT_PASSAGE_LENGTHS)
            }
        )
    )
    prefix_starts = F.transform(
        F.array_intersect("heads", template_prefixes),
        lambda prefix: F.array_position("heads", prefix) - 1,
    )
    starts = F.array_union(starts, prefix_starts.cast("array<int>"))
    spans = F.transform(
        starts, lambda start: F.struct(start, F.slice("sentences", start + 1, length))
    )
    with_prefixes_df = legal_texts_df.withColumn(
        "heads", F.transform("sentences", lambda line: F.substring_index(line, " ", 3))
    )
    with_lengths_df = with_prefixes_df.withColumn(
        "length", F.explode(F.lit(lengths))
    ).where(2 * length < 3 * num_sentences)
    return with_lengths_df.select("wording", F.inline(spans))


def _compute_term_frequencies(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per distinct unigram or bigram, with its sublinear term frequency ``tf``."""
    bigrams = F.zip_with(
        "words",
        F.slice("words", 2, F.size("words")),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )
    terms_df = df.withColumn(
        "term", F.explode(F.concat("words", F.array_compact(bigrams)))
    ).drop("words")
    return terms_df.groupBy(*terms_df.columns).agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )


def _find_nearest_templates(
    passages_df: DataFrame, templates_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the nearest template for each passage that reaches ``min_cosine``. ``distance`` is the negated cosine.

    Both broadcasts are bounded by the size of the caller's template list.
    """
    max_idf = (
        math.log(1 + templates_df.select("license").distinct().count()) + _BASE_WEIGHT
    )
    idf = max_idf - F.log1p(
        F.size(F.collect_set("license").over(Window.partitionBy("term")))
    )
    tfidf_df = (
        _compute_term_frequencies(templates_df)
        .withColumn("idf", idf)
        .withColumn("weight", F.col("tf") * F.col("idf"))
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("template")))
    vectors_df = checkpoint(
        tfidf_df.withColumns({"unit": F.col("weight") / l2_norm, "norm": l2_norm}).drop(
            "tf", "weight"
        )
    )

    # Passages are small but expensive to score, so repartition explicitly to stop AQE from coalescing by size.
    terms_df = _compute_term_frequencies(
        passages_df.repartition(get_shuffle_partitions(passages_df), "passage")
    )
    terms_df = terms_df.join(
        F.broadcast(vectors_df.select("term", "idf").distinct()), "term", "left"
    )
    weight = F.col("tf") * F.coalesce("idf", F.lit(max_idf))
    l2_norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("passage")))
    similarities_df = (
        terms_df.select("passage", "term", (weight / l2_norm).alias("own_unit"))
        .join(F.broadcast(vectors_df), "term")
        .groupBy("passage", "template", "license", "standing", "norm")
        .agg(F.round(F.sum(F.col("own_unit") * F.col("unit")), 6).alias("cosine"))
    )
    nearest = F.min(
        F.struct((-F.col("cosine")).alias("distance"), "license", "standing", "norm")
    ).alias("nearest")
    return (
        similarities_df.where(F.col("cosine") >= min_cosine)
        .groupBy("passage")
        .agg(nearest)
        .select("passage", "nearest.*")
    )


def _select_best_matches(nearest_df: DataFrame) -> DataFrame:
    """Return the best ``match`` for each matched ``wording``, as a struct that sorts better matches first.

    A passage is suppressed if a closer match to the same license starts inside it, and that match either starts nearby
    or is the closest overall. The first remaining passage with the highest priority (``standing``) locates the license.
    Among the passages that start in its first half, the one covering the most template weight identifies the license,
    so a license is not mistaken for a shorter one that it contains.
    """
    license_window = Window.partitionBy("wording", "license", "standing")
    candidate = F.struct("distance", "start")
    nearby_candidates = F.collect_list(candidate).over(
        license_window.orderBy("start").rangeBetween(0, max(_SHORT_PASSAGE_LENGTHS))
    )

    def is_better_overlap(other: Column) -> Column:
        return other.start.between(F.col("start"), F.col("stop") - 1) & (
            other.distance < F.col("distance")
        )

    local_best_df = nearest_df.repartition("wording").withColumn(
        "others",
        F.array_append(nearby_candidates, F.min(candidate).over(license_window)),
    )
    local_best_df = local_best_df.where(~F.exists("others", is_better_overlap)).drop(
        "others"
    )

    priority_order = (-F.col("standing")).alias("order")
    first_match = F.min(F.struct(priority_order, "start", "stop")).over(
        Window.partitionBy("wording")
    )
    candidates_df = local_best_df.withColumn("first", first_match).where(
        "standing = -first.order AND 2 * start < first.start + first.stop"
    )
    coverage_order = F.struct(F.round(F.col("distance") * F.col("norm"), 6), "license")
    return candidates_df.groupBy("wording").agg(
        F.min_by(F.struct(priority_order, "distance", "license"), coverage_order).alias(
            "match"
        )
    )


def _resolve_inherited_licenses(scanned_df: DataFrame) -> DataFrame:
    """Map each ``directory`` to its nearest ``ancestor`` (or itself) with a license file, and the ``inherited`` license."""
    dir_licenses_df = (
        scanned_df.where(
            F.col("path").rlike(_LICENSE_FILE_PATTERN)
            & ~F.col("path").rlike(_CODE_FILE_PATTERN)
        )
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(
            F.coalesce(F.min("match")["license"], F.lit(UNRECOGNISED)).alias(
                "inherited"
            )
        )
    )
    depths = F.sequence(F.lit(0), F.size(F.split("directory", "/")))
    ancestors_df = checkpoint(
        scanned_df.select("directory").dropna().distinct()
    ).withColumn("depth", F.explode(depths))
    ancestors_df = ancestors_df.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth)")
    )
    nearest = F.max(F.struct("depth", "ancestor", "inherited")).alias("nearest")
    resolved_df = (
        skew_join(ancestors_df, checkpoint(dir_licenses_df), "ancestor")
        .groupBy("directory")
        .agg(nearest)
    )
    return resolved_df.select("directory", "nearest.ancestor", "nearest.inherited")
