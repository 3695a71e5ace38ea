"""Test the column expression helpers."""

import json

import pytest
from pyspark.sql import functions as F

from rootward.functions import paths, text, values
from tests.awkward import EDGE_CASE_IDS


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_path_position_is_zero_based_and_null_when_missing(spark):
    path = F.lit(["N1", "N10", "N100"])
    assert evaluate_columns(
        spark, *(paths.position_of(node, path) for node in ("N1", "N100", "N"))
    ) == (0, 2, None)
    assert evaluate_columns(
        spark,
        *(paths.is_descendant_of(node, False, path) for node in ("N10", "N100", "N"))
    ) == (
        True,
        False,
        False,
    )


def test_root_has_no_parent_and_is_its_own_division(spark):
    root = F.lit(["r"])
    assert evaluate_columns(
        spark, paths.parent_of(root), paths.parent_path(root), paths.division_of(root)
    ) == (None, [], "r")


def test_json_round_trip_preserves_ids(spark):
    encoded = paths.path_to_json(F.lit(EDGE_CASE_IDS))
    json_text, decoded = evaluate_columns(
        spark, encoded, paths.path_from_json(F.concat(encoded, F.lit("")))
    )
    assert json.loads(json_text) == decoded == EDGE_CASE_IDS
    assert '"t\\tb\\u001F","g0020"' in json_text and "🌳" in json_text


def test_malformed_json_raises(spark):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        evaluate_columns(spark, paths.path_from_json(F.lit('["a",')))


def test_normalize_id_ignores_only_outer_spaces_leading_zeros_and_ascii_case(spark):
    ids = [" 007 ", "g0021", "0 7", "\t7", "é", "000"]
    assert evaluate_columns(
        spark, *(text.normalize_id(F.lit(node)) for node in ids)
    ) == ("7", "G0021", " 7", "\t7", "é", "")


def test_words_are_distinct_lowercase_and_exclude_numbers(spark):
    actual = evaluate_columns(
        spark,
        text.words(F.lit("CAFÉ top-up, inv 123 café")),
        text.words(F.lit(None).cast("string")),
    )
    assert actual == (["café", "top", "up", "inv"], [])


def test_median_averages_middle_values_for_even_length(spark):
    sorted_lists = [[5], [1, 2], [1, 2, 9], [1, 2, 5, 9]]
    assert evaluate_columns(
        spark, *(values.median_of_sorted(F.lit(numbers)) for numbers in sorted_lists)
    ) == (5, 1.5, 2, 3.5)
