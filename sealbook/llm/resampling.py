"""Select documents that resemble a target dataset by importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's ``gain`` is the log ratio of its frequency in the
target to its frequency in the corpus, and a document's weight is the mean log ratio of its n-grams.
Adding Gumbel noise and taking the top scores gives a weighted sample without replacement.

Web text contains many duplicate lines, so processing is done on *segments*. Each distinct line is
hashed once, and its counts are multiplied by its number of occurrences. The n-grams that span line
breaks form one additional segment per document, called its *seams*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    make_valid_utf8,
    row_number,
    split,
    when,
)

from sealbook.llm.arrays import (
    byte_lengths,
    from_binary,
    offsets,
    parent_indices,
    split_words,
    iter_text_blocks,
    to_binary,
    window_starts,
)
from sealbook.llm.corpus import (
    DOC_KEY_COLUMNS,
    digest,
    seeded_hashes,
    doc_key,
    text_or_empty,
    workspace,
    wrap_rows,
)
from sealbook.operators.joins import salted_join
from sealbook.sinks.folders import materialize

# Logarithms are stored as fixed-point thousandths so that sums are order-independent.
_SCALE = 1_000

_BLOCK_BYTES = 1 << 20
_SUM_COLUMNS = ("n_words", "n_features", "gain")

# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII, except newline, to a space.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        n if n > 127 or chr(n).isalnum() or chr(n) == "\n" else 32 for n in range(256)
    ).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for feature hashing and sampling.

    Features are n-grams of 1 to ``order`` words, hashed into ``buckets`` buckets with CRC-32. The
    sample size is ``percent`` percent of the documents with at least ``least_words`` words, rounded
    down.
    """

    percent: int = 25
    seed: int = 0
    order: int = 2
    buckets: int = 10_000
    least_words: int = 20

    def __post_init__(self) -> None:
        if min(self.order, self.buckets) < 1 or not 0 <= self.percent <= 100:
            raise ValueError(
                "order and buckets must be at least 1, and percent from 0 to 100"
            )

    @property
    def bucket_type(self) -> np.dtype:
        return np.min_scalar_type(self.buckets)


def importance_report(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` if sampled.

    Words are split on ASCII punctuation, whitespace and control characters, and A-Z is lowercased.
    Every ``text`` in ``docs`` and ``target`` is counted in full, without truncation. Ranks start at
    1 and are ordered by descending score, with ties broken by ascending id.

    Null or empty text has no features and a weight of 0. Rows with the same id and text each count
    towards the log ratios, but are sampled as one document and share its rank. A row with a null id
    uses the CRC-32 of its text instead. An empty target is treated as uniform, which favours
    buckets that are rare in the corpus. Other columns are ignored, and empty input returns no rows.
    """
    doc_keys = docs.select(col("doc_id").cast("long"), *doc_key())
    scored = doc_keys.join(_compute_importance(docs, target, config), DOC_KEY_COLUMNS)
    return scored.select("doc_id", "n_features", "weight", "score", "rank")


def resample(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows that ``importance_report`` ranks, with all columns unchanged."""
    sampled = _compute_importance(docs, target, config).filter("rank IS NOT NULL")
    return (
        wrap_rows(docs, *doc_key())
        .join(sampled, DOC_KEY_COLUMNS, "semi")
        .select("row.*")
    )


def _compute_importance(
    docs: DataFrame, target: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Compute the feature count, weight, score and rank for each distinct document key."""
    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(*doc_key(), text)
    with workspace(docs.sparkSession) as checkpoint:
        lines, seams = map(checkpoint, _build_segments(texts, config))
        target_counts = _bucket_counts(
            *_build_segments(target.select(text), config), config
        )
        log_ratios = _compute_log_ratios(
            target_counts, _bucket_counts(lines, seams, config)
        )

        doc_lines = checkpoint(
            _explode_lines(texts).select(*DOC_KEY_COLUMNS, digest("text").alias("line"))
        )
        line_totals = checkpoint(
            _sum_log_ratios(lines.drop("copies"), log_ratios, config)
        )
        segments = salted_join(
            doc_lines, line_totals, "line", spread_by="doc"
        ).unionByName(
            _sum_log_ratios(seams, log_ratios, config), allowMissingColumns=True
        )
        # Each duplicate row contributes all its lines and one seams row, so divide by the copies.
        sums = (f"sum({name}) div sum(copies) AS {name}" for name in _SUM_COLUMNS)
        scored = checkpoint(
            _add_scores(
                segments.groupBy(*DOC_KEY_COLUMNS).agg(*map(expr, sums)), config
            )
        )
        return materialize(_add_ranks(scored, config))


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", explode(split("text", "\n"))).filter("text != ''")


def _build_segments(
    texts: DataFrame, config: ResamplingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return distinct lines and per-row seams, with ``copies``, ``n_words`` and ``buckets``."""
    line_counts = _explode_lines(texts).groupBy("text").agg(count("*").alias("copies"))
    lines = _hash_segments(
        line_counts.withColumn("line", digest("text")), config, seams=False
    )
    seams = _hash_segments(
        texts.withColumn("copies", lit(1).cast("long")), config, seams=True
    )
    return lines, seams


def _hash_segments(
    segments: DataFrame, config: ResamplingConfig, seams: bool
) -> DataFrame:
    """Replace ``text`` with its feature buckets, using only cross-line n-grams if ``seams``."""

    def hash_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches, _BLOCK_BYTES):
            features = list(_extract_features(batch["text"], config, seams))
            buckets = pc.binary_join_element_wise(
                *(to_binary(*ngrams) for ngrams in features), b""
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(features[0][1])
            )
            yield with_counts.append_column("buckets", buckets)

    passthrough_ddl = segments.drop("text").schema.toDDL()
    return segments.mapInArrow(
        hash_features, f"{passthrough_ddl}, n_words long, buckets binary"
    )


def _extract_features(
    texts: pa.Array, config: ResamplingConfig, seams: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bucket ids and per-text feature counts for each n-gram order, starting at unigrams."""
    normalized = to_binary(
        _NORMALIZATION_TABLE[from_binary(texts, np.uint8)], byte_lengths(texts)
    )
    lines = pc.split_pattern(normalized.view(pa.string()), "\n")
    words, words_per_line = split_words(lines.flatten())
    n_words = np.diff(offsets(words_per_line)[lines.offsets.to_numpy()])
    line_ids = parent_indices(words_per_line)
    for length in range(1, config.order + 1):
        starts, counts = window_starts(n_words, length)
        if seams:
            spans_lines = line_ids[starts] != line_ids[starts + length - 1]
            starts, counts = starts[spans_lines], np.diff(
                offsets(spans_lines)[offsets(counts)]
            )
        ngrams = pc.binary_join_element_wise(
            *(words.take(starts + n) for n in range(length)), " "
        )
        ngram_bytes = ngrams.cast(pa.binary()).to_numpy(zero_copy_only=False)
        checksums = np.fromiter(map(crc32, ngram_bytes), np.int64, len(ngram_bytes))
        yield (checksums % config.buckets).astype(config.bucket_type), counts


def _unpack_buckets(
    batch: pa.RecordBatch, config: ResamplingConfig
) -> tuple[np.ndarray, np.ndarray]:
    dtype = config.bucket_type
    return (
        from_binary(batch["buckets"], dtype),
        byte_lengths(batch["buckets"]) // dtype.itemsize,
    )


def _bucket_counts(
    lines: DataFrame, seams: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    """Count the occurrences of each bucket, weighting every segment by its ``copies``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(config.buckets, np.int64)
        for batch in iter_text_blocks(batches, _BLOCK_BYTES, "buckets"):
            buckets, sizes = _unpack_buckets(batch, config)
            np.add.at(counts, buckets, np.repeat(batch["copies"].to_numpy(), sizes))
        used_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": used_buckets, "features": counts[used_buckets]}
        )

    segments = lines.select("copies", "buckets").union(
        seams.select("copies", "buckets")
    )
    grouped = segments.mapInArrow(
        count_partition, "bucket long, features long"
    ).groupBy("bucket")
    bucket_ids, totals = (
        column.to_numpy() for column in grouped.sum("features").toArrow().columns
    )
    return np.bincount(bucket_ids, totals, config.buckets)


def _compute_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log frequency ratio, with add-one smoothing."""
    target_smoothed = target_counts + 1.0
    corpus_smoothed = corpus_counts + 1.0
    ratios = (
        target_smoothed
        * corpus_smoothed.sum()
        / (corpus_smoothed * target_smoothed.sum())
    )
    return np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios])


def _sum_log_ratios(
    segments: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    """Replace each segment's ``buckets`` with its feature count and total log ratio (``gain``)."""

    def sum_per_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches, _BLOCK_BYTES, "buckets"):
            buckets, sizes = _unpack_buckets(batch, config)
            totals = np.diff(offsets(log_ratios[buckets])[offsets(sizes)])
            with_totals = batch.drop_columns("buckets").append_column(
                "gain", pa.array(totals)
            )
            yield with_totals.append_column("n_features", pa.array(sizes, pa.int64()))

    passthrough_ddl = segments.drop("buckets").schema.toDDL()
    return segments.mapInArrow(
        sum_per_segment, f"{passthrough_ddl}, gain long, n_features long"
    )


def _add_scores(doc_totals: DataFrame, config: ResamplingConfig) -> DataFrame:
    (doc_hash,) = seeded_hashes(config.seed, 1, key="doc")
    gumbel_noise = floor(-_SCALE * ln(-ln((doc_hash + 0.5) / 2**32)))
    weight = expr(
        "if(n_features = 0, 0, (gain - pmod(gain, n_features)) div n_features)"
    )
    return doc_totals.withColumns({"weight": weight, "score": weight + gumbel_noise})


def _add_ranks(scored: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Rank sampled documents by the count of higher-scoring ones plus a row number among ties.

    Scores are bounded logarithms in thousandths, so there are fewer than 200,000 distinct values.
    Only the per-score counts go through a single partition and are broadcast, and the noise
    prevents skew on any one score.
    """
    is_eligible = col("n_words") >= config.least_words
    top_scores = (
        scored.filter(is_eligible)
        .groupBy("score")
        .count()
        .withColumn(
            "higher", F.sum("count").over(Window.orderBy(desc("score"))) - col("count")
        )
        .withColumn("quota", expr(f"sum(count) OVER () * {config.percent} div 100"))
        .filter("higher < quota")
    )
    joined = scored.join(broadcast(top_scores), "score", "left")
    is_candidate = is_eligible & col("higher").isNotNull()
    rank = col("higher") + row_number().over(
        Window.partitionBy("score").orderBy(*DOC_KEY_COLUMNS)
    )
    candidates = joined.filter(is_candidate).withColumn(
        "rank", when(rank <= col("quota"), rank)
    )
    all_docs = candidates.unionByName(
        joined.filter(~is_candidate), allowMissingColumns=True
    )
    return all_docs.select(*DOC_KEY_COLUMNS, "n_features", "weight", "score", "rank")
