"""Document table conventions and intermediate storage shared by all operators.

A table needs an integer ``doc_id`` and a ``text``. Both are nullable, and ids need not be unique:
rows are identified by the combination of id and text. Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from sealbook.sinks.folders import scratch

Materializer = Callable[[DataFrame], DataFrame]

DOC_KEY_COLUMNS = ["doc", "variant"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def sanitize_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, making null text empty and invalid UTF-8 U+FFFD."""
    text = make_valid_utf8(text_or_empty()).alias("text")
    return docs_df.select(col("doc_id").cast("long"), text)


def doc_key() -> list[Column]:
    """Return two non-null numeric key columns that match for rows with the same id and text."""
    variant = xxhash64(col("doc_id").isNull(), "text")
    return [
        coalesce("doc_id", crc32("text"), lit(0)).alias("doc"),
        variant.alias("variant"),
    ]


def digest(value: Column | str) -> Column:
    """Return a 16-byte hash of a value."""
    halves = (lpad(F.hex(xxhash64(lit(seed), value)), 16, "0") for seed in (0, 1))
    return unhex(concat(*halves))


def seeded_hashes(seed: int, count: int, key: str = "doc_id") -> list[Column]:
    """Derive up to eight 32-bit hashes from the SHA-256 of ``<seed>:<key>``.

    A null key is treated as an empty string.
    """
    hex_digest = sha2(concat_ws("", lit(f"{seed}:"), col(key).cast("string")), 256)
    return [
        conv(substring(hex_digest, 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(count)
    ]


def wrap_rows(docs_df: DataFrame, *keys: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct alongside ``keys`` to avoid column name collisions."""
    return docs_df.select(struct("*").alias("row"), *keys)


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns of the same name."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens made of Unicode letters, marks and digits."""
    # Matching a-z first skips the slower Unicode category check for most characters.
    return regexp_extract_all(lower(text), lit(r"[a-z[\p{L}\p{M}\p{N}]]++"), 0)


def total_text_bytes(docs_df: DataFrame) -> int:
    return docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_bucket_count(docs_df: DataFrame, bytes_per_bucket: int) -> int:
    """Choose a bucket count that keeps the cluster busy and bounds the text size per bucket."""
    return max(
        get_shuffle_partitions(docs_df.sparkSession),
        total_text_bytes(docs_df) // bytes_per_bucket + 1,
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to shared storage until the context exits.

    A checkpoint survives executor loss, so its upstream shuffle files are no longer needed.
    Within the context, Spark deletes them immediately instead of waiting for garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch(spark) as checkpoint:
            yield checkpoint
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
