"""Column expressions for ids and free text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_id(value: Column | str) -> Column:
    """Normalize a manually entered id: trim spaces, strip leading zeros and uppercase ASCII letters."""
    stripped = F.regexp_replace(F.trim(value), "^0+", "")
    return F.translate(stripped, string.ascii_lowercase, string.ascii_uppercase)


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words. Digits are dropped because they are mostly invoice numbers."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}]+"), 0)
    )
