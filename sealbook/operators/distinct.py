"""Full-row deduplication that minimizes the shuffle size of wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, xxhash64
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FINGERPRINT = "fingerprint"
COPIES = "copies"

_MAX_HOT_SLOTS = 1_000

# These two bytes never occur in UTF-8, so different rows never serialize to the same string.
_SEPARATOR = "string(X'FF')"
_NULL = "string(X'FE')"


def fingerprint(schema: StructType) -> Column:
    """Return the SHA-256 hash of the schema's columns, for use as a deduplication key."""

    def to_string_sql(field: StructField) -> str:
        name = f"`{field.name}`"
        if isinstance(field.dataType, StringType | IntegralType):
            return f"string({name})"
        if isinstance(field.dataType, TimestampType):
            return f"string(unix_micros({name}))"
        return f"to_json(array({name}))"

    values = ", ".join(f"coalesce({to_string_sql(field)}, {_NULL})" for field in schema)
    return expr(f"unhex(sha2(concat_ws({_SEPARATOR}, {values}), 256))")


def distinct_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``rows.distinct().select(*columns)`` with an added ``fingerprint`` column.

    Only the selected columns and a 32-byte hash are shuffled, not multi-kilobyte claims. Duplicates
    are dropped map-side first, and including the fingerprint in the shuffle key prevents skew.
    """
    return rows.select(*columns, fingerprint(rows.schema).alias(FINGERPRINT)).distinct()


def contents_of(rows: DataFrame) -> str:
    """Return a short, order-independent checksum of the rows, including duplicates."""
    hashes = xxhash64(*rows.columns).cast("decimal(38, 0)")
    row_count, hash_sum = rows.agg(count("*"), F.sum(hashes)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def find_hot_slots(rows: DataFrame, threshold: int = 100_000) -> list[int]:
    """Return up to ``_MAX_HOT_SLOTS`` slots with more than ``threshold`` rows, largest first."""
    hot_slots = rows.groupBy("slot").count().filter(f"count > {threshold}")
    return [
        row.slot
        for row in hot_slots.orderBy(desc("count"), "slot").take(_MAX_HOT_SLOTS)
    ]


def deduplicate_by_range(
    rows: DataFrame, range_cols: Sequence[str], hot_slots: list[int]
) -> DataFrame:
    """Deduplicate rows and count their ``copies`` in one range shuffle on ``range_cols``.

    A range shuffle has no map-side aggregation, so the rows of ``hot_slots`` are pre-aggregated
    separately to keep their duplicates from overloading a single task.
    """
    weighted = rows.withColumn(COPIES, lit(1))
    if hot_slots:
        is_hot_slot = col("slot").isin(hot_slots)
        hot_counts = rows.filter(is_hot_slot).groupBy(*rows.columns).count()
        weighted = weighted.filter(~is_hot_slot).union(hot_counts)
    partitioned = weighted.repartitionByRange(*range_cols)
    return partitioned.groupBy(*rows.columns).agg(F.sum(COPIES).alias(COPIES))
