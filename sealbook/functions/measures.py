"""Ratio and aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count_distinct, expr


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio as a percentage, rounded half to even to one decimal place."""
    return expr(f"bround(100D * {numerator} / {denominator}, 1)")


def count_tokenized() -> Column:
    """Count the tokenized rows in a group."""
    return expr("count_if(is_tokenized = 1)")


def null_if_empty(column: str) -> Column:
    """Replace empty strings, which represent missing values, with null."""
    return expr(f"nullif({column}, '')")


def count_addresses(column: str) -> Column:
    """Return the exact count of distinct non-empty values in a group."""
    return count_distinct(null_if_empty(column))
