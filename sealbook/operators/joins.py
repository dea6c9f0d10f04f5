"""Salted lookup joins for skewed keys, and Bloom filtering to reduce join shuffles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from sealbook.sinks.folders import materialize

ROWS_PER_SALT = 2_000
MAX_HOT_KEYS = 10_000
BLOOM_FILTER_WORDS = 1 << 20


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Return ``df.join(lookup, key, how)``, salting hot keys to avoid skew.

    If a broadcastable side is under the session's broadcast threshold, the join is left to Spark.
    Otherwise a pass over the join key finds the hot keys. Their rows are salted by the hash of
    ``spread_by``, and only their lookup rows are replicated.

    If ``df`` is expensive to recompute, pass a cheaper table as ``sized_like`` to count keys in.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    if (how == "inner" and _fits_broadcast(df)) or _fits_broadcast(lookup):
        return df.join(lookup, key, how)
    hot_keys = find_hot_keys(df if sized_like is None else sized_like, key)
    return _join_with_salts(df, lookup, key, spread_by, how, hot_keys)


def make_salted_joiner(
    lookup: DataFrame, key: str, sized_like: DataFrame
) -> Callable[[DataFrame, Column | str], DataFrame]:
    """Build a reusable inner ``salted_join`` for several tables with the same skew.

    The returned function takes a DataFrame and ``spread_by``. The hot keys of ``sized_like`` are
    computed once and materialized.
    """
    if _fits_broadcast(lookup):
        return lambda df, _: df.join(lookup, key)
    hot_keys = materialize(find_hot_keys(sized_like, key))
    return lambda df, spread_by: _join_with_salts(
        df, lookup, key, spread_by, "inner", hot_keys
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Prefilter ``df`` to the keys in ``keys_df``, with false positives, to shrink a join shuffle.

    Each key sets one bit in a bitmap of at most ``num_words`` words, and only the bitmap is
    broadcast. More keys mean more false positives. Filtering is skipped if the join will broadcast
    a side anyway. The key must have the same type in both tables.
    """
    if _fits_broadcast(keys_df) or _fits_broadcast(df):
        return df
    word_index = expr(f"pmod(xxhash64({key}) >> 6, {num_words})")
    bit_mask = expr(f"1L << int(xxhash64({key}) & 63)")
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "semi")


def find_hot_keys(df: DataFrame, key: str, most: int = MAX_HOT_KEYS) -> DataFrame:
    """Return the top ``most`` hot keys and their ``_salts`` counts. Others are joined unsalted."""
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(f"_rows > {ROWS_PER_SALT}")
        .orderBy(desc("_rows"), key)
        .limit(most)
        .select(
            key, expr(f"least(ceil(_rows / {ROWS_PER_SALT}), {max_salts}) AS _salts")
        )
    )


def _join_with_salts(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    hot_keys = broadcast(hot_keys)
    num_salts = expr("coalesce(_salts, 1)")
    row_salt = pmod(xxhash64(spread_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    left = df.join(hot_keys, key, "left").withColumn("_salt", row_salt).drop("_salts")
    right = (
        lookup.join(hot_keys, key, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return left.join(right, [key, "_salt"], how).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
