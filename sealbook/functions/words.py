"""Tokenize names and descriptions into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace


def words(text: Column | str) -> Column:
    """Extract lowercase words of two or more Unicode letters, splitting camel case ('JobTitle')."""
    spaced_text = regexp_replace(text, r"(?<=\p{Ll})(?=\p{Lu})", " ")
    return regexp_extract_all(lower(spaced_text), lit(r"[\p{L}\p{M}]{2,}"), 0)
