"""An interpolated, modified Kneser-Ney language model (Chen and Goodman, 1998) for each language.

The model is byte-level, so it needs no word segmentation in any script and has no out-of-vocabulary
words. A context has at most 256 successors, which avoids hot keys. Spark counts the n-grams of all
documents and estimates the model from the full counts, without pruning or sampling.

The model is stored in shards, each a sorted array of 64-bit hashes with a parallel array of
weights. A context's weight is the log of its back-off mass, and an n-gram's is the log ratio of its
probability to the back-off estimate. A byte's log-probability is then the uniform log-probability
plus the weights found for its contexts and n-grams.

Shards are grouped into frequency tiers: an entry in tier t occurs about 2^t times in the training
data. Since a score is a sum, it can be computed in two stages. The highest tiers, which serve
nearly all lookups, are broadcast, and only the keys missing from them are joined with the remaining
tiers. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    shiftright,
    when,
    xxhash64,
)

from sealbook.llm.arrays import (
    BLOCK_BYTES,
    byte_lengths,
    combine,
    from_binary,
    offsets,
    iter_text_blocks,
)
from sealbook.llm.corpus import workspace
from sealbook.llm.parcels import Entries, EntryCodec, select
from sealbook.operators.joins import salted_join
from sealbook.sinks.folders import materialize

BROADCAST_BYTES = 64 << 20

_WEIGHT_TABLE_CODEC = EntryCodec(key="u8", weight="f4")
_ENTRY_BYTES = 12
_NUM_TIERS = 64
_MAX_ORDER = 6

# Start-of-text and end-of-text markers. Neither byte occurs in valid UTF-8.
_START, _END = 0xFF, 0xFE

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Noisy text can miss several keys per byte, so use smaller blocks when collecting missing keys.
_LISTING_BLOCK_BYTES = 1 << 20

# For one key type: each n-gram's key index, the distinct keys, and their weights (NaN if missing).
Lookup = tuple[np.ndarray, np.ndarray, np.ndarray]


def language_key(*group_cols: Column) -> Column:
    """Hash ``lang`` (including null) and any additional ``group_cols`` into a numeric key."""
    return xxhash64("lang", *group_cols).alias("language")


@dataclass(frozen=True)
class KneserNeyModel:
    """A model stored at ``path``. ``entries`` maps each tier to its entry count."""

    path: str
    order: int
    entries: dict[int, int]

    @classmethod
    def train(
        cls, texts: DataFrame, path: str, order: int = 5, shard_entries: int = 1 << 18
    ) -> KneserNeyModel:
        """Train on ``text`` per ``language`` and write the model to ``path``, which must not exist."""
        if not 1 <= order <= _MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {_MAX_ORDER}")
        with workspace(texts.sparkSession) as checkpoint:
            counts = checkpoint(
                _compute_adjusted_counts(checkpoint(_count_ngrams(texts, order)), order)
            )
            discounted = checkpoint(
                _apply_discounts(counts, checkpoint(_estimate_discounts(counts)))
            )
            shards = _build_sorted_shards(
                checkpoint(_interpolate_weights(discounted, order)), shard_entries
            )
            metadata = {"order": lit(order), "entries": expr("length(key) div 8")}
            shards.withColumns(metadata).write.option("maxRecordsPerFile", 1).parquet(
                path
            )
        return cls.open(texts.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KneserNeyModel:
        tiers = (
            spark.read.parquet(path).groupBy("order", "tier").sum("entries").collect()
        )
        return cls(
            path,
            tiers[0].order if tiers else 1,
            {tier: size for _, tier, size in tiers},
        )

    def common_tiers(self, max_bytes: int) -> list[int]:
        """Return the highest tiers that together fit in ``max_bytes``."""
        tiers = sorted(self.entries, reverse=True)
        totals = accumulate(self.entries[tier] * _ENTRY_BYTES for tier in tiers)
        return [
            tier
            for tier, total in zip(tiers, totals, strict=True)
            if total <= max_bytes
        ]

    def score(
        self,
        texts: DataFrame,
        transform: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> DataFrame:
        """Return each row's ``transform`` output plus ``surprise``, its negative log-probability.

        ``texts`` must have ``language`` and non-null ``text`` columns, and is read once.
        ``transform`` maps a batch of its rows to the same number of rows with ``schema``. At most
        ``broadcast_bytes`` of the model are broadcast, which affects performance but not the
        scores. The result is materialized.
        """
        spark, order = texts.sparkSession, self.order
        tiers = self.common_tiers(broadcast_bytes)
        is_fully_broadcast = len(tiers) == len(self.entries)
        is_broadcast_tier = col("tier").isin(tiers)
        shards = spark.read.schema(f"{_WEIGHT_TABLE_CODEC.schema}, tier long").parquet(
            self.path
        )
        broadcast_shards = spark.sparkContext.broadcast(
            shards.where(is_broadcast_tier).toArrow()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            table = _unpack_sorted_entries(broadcast_shards.value)
            for block in iter_text_blocks(
                batches, BLOCK_BYTES if is_fully_broadcast else _LISTING_BLOCK_BYTES
            ):
                ngram_idx, languages, ngrams = _distinct_ngrams(block, order)
                lookups = list(_look_up_ngrams(table, languages, ngrams, order))
                text_offsets = offsets(byte_lengths(block["text"]) + 1)
                rows = transform(block).append_column(
                    "surprise", _compute_surprisal(ngram_idx, text_offsets, lookups)
                )
                if not is_fully_broadcast:
                    rows = rows.append_column(
                        "_missing",
                        _collect_missing_keys(ngram_idx, text_offsets, lookups),
                    )
                yield rows

        schema = f"{schema}, surprise double"
        if is_fully_broadcast:
            return materialize(texts.mapInArrow(score_batches, schema))
        with workspace(spark) as checkpoint:
            schema = f"{schema}, _missing array<struct<key: long, times: long>>"
            scored = texts.mapInArrow(score_batches, schema)
            scored = checkpoint(
                scored.withColumn("_row", monotonically_increasing_id())
            )
            return materialize(
                _add_missing_weights(
                    scored, checkpoint(_unpack_shards(shards.where(~is_broadcast_tier)))
                )
            )


def _unpack_shards(shards: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in map(_WEIGHT_TABLE_CODEC.unpack, batches):
            yield pa.record_batch(entries | {"key": entries["key"].view(np.int64)})

    return shards.mapInArrow(unpack, "key long, weight float")


def _add_missing_weights(scored: DataFrame, rare_weights: DataFrame) -> DataFrame:
    """Update the scores with the weights of keys missing from the broadcast tiers.

    The join is salted because a key that is rare in the model can still be hot in the scored texts.
    """
    missing_keys = scored.select("_row", inline("_missing"))
    matched = salted_join(missing_keys, rare_weights, "key", spread_by="_row")
    adjustments = matched.groupBy("_row").agg(
        expr("sum(times * double(weight)) AS _gain")
    )
    return (
        scored.join(adjustments, "_row", "left")
        .withColumn("surprise", expr("surprise - coalesce(_gain, 0)"))
        .drop("_row", "_missing", "_gain")
    )


def _distinct_ngrams(
    block: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode the n-grams ending at each byte and at each end-of-text marker.

    Returns the n-gram index per position, and the language and packed bytes per distinct n-gram.
    """
    start = bytes([_START] * (order - 1))
    end = bytes([_END])
    padded = pc.binary_join_element_wise(
        start, block["text"].cast(pa.binary()), end, b""
    )
    buffer = np.append(from_binary(padded, np.uint8), np.zeros(8, np.uint8))
    n_symbols = byte_lengths(padded) - len(start)
    run_lengths = np.stack(
        [n_symbols, np.full_like(n_symbols, len(start))], axis=1
    ).ravel()
    is_valid_start = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)

    # View the buffer as overlapping big-endian integers, one starting at each byte.
    packed = (
        np.ndarray(len(is_valid_start), ">u8", buffer, strides=1)[is_valid_start]
        >> 64 - 8 * order
    )
    language_idx, languages = pd.factorize(block["language"].to_numpy())
    packed |= np.repeat(language_idx.astype(np.uint64) << 8 * order, n_symbols)
    ngram_idx, distinct = pd.factorize(packed, size_hint=1 << 18)
    return (
        ngram_idx,
        languages[distinct >> 8 * order],
        (distinct % (1 << 8 * order)).astype(np.int64),
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ngram_idx, languages, ngrams = _distinct_ngrams(block, order)
            yield pa.record_batch(
                {"language": languages, "gram": ngrams, "count": np.bincount(ngram_idx)}
            )

    partial_counts = texts.mapInArrow(
        count_per_block, "language long, gram long, count long"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))


def _compute_adjusted_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Add continuation counts (the number of distinct preceding bytes) for lower-order n-grams.

    N-grams that begin with the start-of-text marker keep their raw counts.
    """
    levels = [top_order_counts.withColumns({"uses": col("count"), "n": lit(order)})]
    for n in reversed(range(1, order)):
        is_text_start = f"shiftright(gram, {8 * n - 8}) & 255 = {_START}"
        by_suffix = levels[-1].groupBy("language", expr(f"gram % {256**n} AS gram"))
        count = expr(f"sum(if({is_text_start}, count, 1)) AS count")
        levels.append(
            by_suffix.agg(count, F.sum("uses").alias("uses")).withColumn("n", lit(n))
        )
    return reduce(DataFrame.unionByName, levels)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order from the counts of counts 1 to 4."""
    counts_of_counts = (
        expr(f"double(count_if(count = {k})) AS n{k}") for k in (1, 2, 3, 4)
    )
    estimates = (
        f"{k} - try_divide({k + 1} * n1 * n{k + 1}, (n1 + 2 * n2) * n{k})"
        for k in (1, 2, 3)
    )
    fallback = lit(list(_FALLBACK_DISCOUNTS))
    is_valid = expr("least(n1, n2, n3, n4) > 0 AND array_min(estimates) > 0")
    return (
        counts.groupBy("language", "n")
        .agg(*counts_of_counts)
        .withColumn("estimates", array(*map(expr, estimates)))
        .select(
            "language",
            "n",
            when(is_valid, col("estimates")).otherwise(fallback).alias("discounts"),
        )
    )


def _apply_discounts(counts: DataFrame, discounts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``back_off`` mass."""
    context_window = Window.partitionBy("language", "n", shiftright("gram", 8))
    discount = expr("discounts[int(least(count, 3)) - 1]")
    total = F.sum("count").over(context_window)
    return counts.join(discounts, ["language", "n"]).select(
        "language",
        "n",
        "gram",
        floor(log2("uses")).alias("tier"),
        floor(log2(F.sum("uses").over(context_window))).alias("context_tier"),
        ((col("count") - discount) / total).alias("own"),
        (F.sum(discount).over(context_window) / total).alias("back_off"),
        (F.min("gram").over(context_window) == col("gram")).alias("speaks_for_context"),
    )


def _interpolate_weights(discounted: DataFrame, order: int) -> DataFrame:
    """Compute log weights by interpolating from unigrams up. A negative ``n`` marks a context."""
    levels = [discounted.where("n = 1").withColumn("lower", lit(1 / 256))]
    for n in range(2, order + 1):
        probability_sql = "own + back_off * lower AS lower"
        lower_order = levels[-1].selectExpr(
            "language", "gram AS suffix", probability_sql
        )
        ngrams = discounted.where(f"n = {n}").withColumn(
            "suffix", col("gram") % 256 ** (n - 1)
        )
        levels.append(ngrams.join(lower_order, ["language", "suffix"]).drop("suffix"))
    ngram_sql = "n, gram, log1p(own / (back_off * lower)), tier"
    context_sql = "-n, shiftright(gram, 8), if(speaks_for_context, ln(back_off), NULL), context_tier"
    stack_sql = f"stack(2, {ngram_sql}, {context_sql}) AS (n, gram, weight, tier)"
    return (
        reduce(DataFrame.unionByName, levels).selectExpr("language", stack_sql).dropna()
    )


def _build_sorted_shards(weights: DataFrame, shard_entries: int) -> DataFrame:
    """Hash-partition each tier into sorted shards of target size ``shard_entries``, one per row."""
    shard_counts = np.zeros(_NUM_TIERS, np.int64)
    for tier, n_entries in weights.groupBy("tier").count().collect():
        shard_counts[tier] = n_entries // shard_entries + 1
    shard_offsets = offsets(shard_counts)

    def partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *key_parts, weight, tier = (column.to_numpy() for column in batch.columns)
            key = combine(*key_parts)
            shard = shard_offsets[tier] + key.view(np.int64) % shard_counts[tier]
            yield from _WEIGHT_TABLE_CODEC.pack(
                {"key": key, "weight": weight}, shard
            ).to_batches()

    def sort_shard(packed: pa.Table) -> pa.Table:
        entries = _unpack_sorted_entries(packed)
        shard = packed["bucket"][0].as_py()
        tier = np.searchsorted(shard_offsets, [shard], side="right") - 1
        sorted_shard = _WEIGHT_TABLE_CODEC.pack(
            entries, np.full(len(entries["key"]), shard)
        )
        return sorted_shard.append_column("tier", [tier])

    by_shard = weights.mapInArrow(
        partition_weights, _WEIGHT_TABLE_CODEC.schema
    ).groupBy("bucket")
    return by_shard.applyInArrow(sort_shard, f"{_WEIGHT_TABLE_CODEC.schema}, tier long")


def _unpack_sorted_entries(packed: pa.Table) -> Entries:
    table = _WEIGHT_TABLE_CODEC.unpack(packed)
    return select(table, np.argsort(table["key"], kind="stable"))


def _look_up_weights(table: Entries, keys: np.ndarray) -> np.ndarray:
    """Look up each key's weight by binary search, returning NaN for missing keys."""
    weights = np.full(len(keys), np.nan, np.float32)
    if len(table["key"]):
        sort_idx = np.argsort(keys)
        positions = np.searchsorted(table["key"], keys[sort_idx]).clip(
            max=len(table["key"]) - 1
        )
        is_match = table["key"][positions] == keys[sort_idx]
        weights[sort_idx] = np.where(is_match, table["weight"][positions], np.nan)
    return weights


def _look_up_ngrams(
    table: Entries, languages: np.ndarray, ngrams: np.ndarray, order: int
) -> Iterator[Lookup]:
    """Look up the weights of the n-grams' suffixes of every length, and of each suffix's context."""
    for n in range(1, order + 1):
        suffix = ngrams & (1 << 8 * n) - 1
        for hashes in (
            combine(languages, n, suffix),
            combine(languages, -n, suffix >> 8),
        ):
            key_idx, keys = pd.factorize(hashes, size_hint=1 << 12)
            yield key_idx, keys, _look_up_weights(table, keys)


def _compute_surprisal(
    ngram_idx: np.ndarray, text_offsets: np.ndarray, lookups: list[Lookup]
) -> pa.Array:
    """Sum surprisal per text from the weights found. ``text_offsets`` index into ``ngram_idx``."""
    surprisal = np.log(256)
    for key_idx, _, weights in lookups:
        surprisal = surprisal - np.nan_to_num(weights)[key_idx]
    return pa.array(np.add.reduceat(surprisal[ngram_idx], text_offsets[:-1]))


def _collect_missing_keys(
    ngram_idx: np.ndarray, text_offsets: np.ndarray, lookups: list[Lookup]
) -> pa.Array:
    """Return each text's missing keys with their occurrence counts (``times``)."""
    has_missing_key = np.any(
        [np.isnan(weights)[key_idx] for key_idx, _, weights in lookups], axis=0
    )
    positions = np.flatnonzero(has_missing_key[ngram_idx])
    rows = np.searchsorted(text_offsets, positions, side="right") - 1
    unresolved_ngrams = ngram_idx[positions]
    parts = []
    for key_idx, keys, weights in lookups:
        required_idx = key_idx[unresolved_ngrams]
        pairs = (rows << 32 | required_idx)[np.isnan(weights)[required_idx]]
        pairs, counts = np.unique(pairs, return_counts=True)
        parts.append((pairs >> 32, keys[pairs % (1 << 32)].view(np.int64), counts))
    row_idx, missing_keys, counts = map(np.concatenate, zip(*parts, strict=True))
    sort_idx = np.argsort(row_idx, kind="stable")
    entries = pa.StructArray.from_arrays(
        [missing_keys[sort_idx], counts[sort_idx]], ["key", "times"]
    )
    return pa.ListArray.from_arrays(
        offsets(np.bincount(row_idx, minlength=len(text_offsets) - 1)), entries
    )
