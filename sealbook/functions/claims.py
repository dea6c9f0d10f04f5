"""Size, format and validity period of the claim in an attestation row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, octet_length, substring, when

SAMPLE_LENGTH = 200


def claim_size() -> Column:
    """Return the claim's length in UTF-8 bytes."""
    return octet_length("claim_data")


def claim_sample() -> Column:
    """Truncate the claim to ``SAMPLE_LENGTH`` code points for display."""
    return substring("claim_data", 1, SAMPLE_LENGTH)


def looks_like_json() -> Column:
    """Check whether the claim starts with an opening brace, without validating it as JSON."""
    return expr("startswith(claim_data, '{')")


def is_hex(column: str, digits: str = "0-9a-fA-F") -> Column:
    """Check whether the column is a non-empty, even-length string containing only ``digits``."""
    return expr(
        rf"octet_length({column}) % 2 = 0 AND {column} RLIKE r'\A[{digits}]++\z'"
    )


def claim_format() -> Column:
    """Classify the claim heuristically as 'JSON', 'HEX' or 'TEXT'."""
    return (
        when(looks_like_json(), "JSON")
        .when(is_hex("claim_data"), "HEX")
        .otherwise("TEXT")
    )


def validity_seconds() -> Column:
    """Return seconds from issue to expiry (null if no expiry), as a double to avoid sum overflow."""
    return expr("if(expiry > 0, double(expiry) - unix_seconds(timestamp), NULL)")


def is_expired_at(epoch_seconds: Column, expiry_col: str = "expiry") -> Column:
    """Check whether the claim has expired at a Unix time. An expiry <= 0 means it never expires."""
    return (col(expiry_col) > 0) & (col(expiry_col) <= epoch_seconds)
