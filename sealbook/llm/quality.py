"""Document quality filtering based on word-level heuristics and perplexity.

Gibberish and keyword lists have unusually high perplexity, and filler text unusually low. Typical
values differ by language, so each language has its own band of acceptable perplexities. Bands are
derived from the corpus's own quartiles, so they reject only outliers rather than a fixed fraction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    expr,
    lit,
    log1p,
    make_valid_utf8,
    percentile,
)

from sealbook.llm.arrays import (
    byte_lengths,
    combine,
    from_binary,
    is_first_occurrence,
    is_duplicated,
    offsets,
    parent_indices,
    split_words,
    window_hashes,
    window_starts,
)
from sealbook.llm.corpus import text_or_empty
from sealbook.llm.kneser_ney import BROADCAST_BYTES, KneserNeyModel, language_key
from sealbook.operators.joins import salted_join
from sealbook.sinks.folders import materialize, work_folder

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3

# Longer words count as multiple words, e.g. a whole line in a script that does not use spaces.
_WORD_BYTES = 32


@dataclass(frozen=True)
class QualityConfig:
    """Thresholds for the quality filter.

    A text needs at least ``least_words`` words, at most ``repeated_percent`` percent of which may
    fall in repeated n-grams.

    Its log-perplexity may be up to ``below`` interquartile ranges (IQRs) below its language's lower
    quartile, and up to ``above`` IQRs above the upper quartile. The IQR is clamped to at least
    ``least_spread`` and 2% of the upper quartile, so that a heavily duplicated corpus still accepts
    other texts.
    """

    least_words: int = 50
    repeated_percent: int = 50
    below: float = 3.0
    above: float = 2.5
    least_spread: float = 0.25


def evaluate_quality(
    docs: DataFrame,
    config: QualityConfig = QualityConfig(),
    model: KneserNeyModel | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept``, perplexity and its bounds.

    Words are split on ASCII whitespace. The five counts are words, code points in words, the
    symbols ``#*$%&|<>``, non-blank lines that duplicate an earlier line, and words covered by
    trigrams that repeat within the text. A row is kept if it passes the count-based rules and its
    perplexity is within the inclusive bounds computed from the passing rows of the same ``lang``.

    Perplexity is normalized by the number of words containing a letter or digit, so standalone
    symbols add surprisal but not length. Words over 32 bytes count as one word per 32 bytes, so
    very long words do not dominate. Filtering uses ``log_perplexity``, which stays finite when the
    perplexity itself overflows.

    If no ``model`` trained on trusted text is given, one is trained on the full text of all input
    documents. Such a model would memorize their gibberish, so the texts are split into two folds by
    hash and each fold is scored with the other's counts. At most ``broadcast_bytes`` of the model
    are broadcast; a higher limit reduces shuffling without changing the result.

    Null text is treated as empty and therefore fails. A null or missing ``lang`` is treated as a
    separate language. Every row is returned and counted, regardless of its id or of duplicates.
    Other columns are ignored, and empty input returns no rows.
    """
    if "lang" not in docs.columns:
        docs = docs.withColumn("lang", lit(None).cast("string"))
    text = make_valid_utf8(text_or_empty()).alias("text")
    scoring_key = language_key()
    if model is None:
        fold = F.hash(text_or_empty()) < 0
        path = work_folder(docs.sparkSession, "language-model")
        model = KneserNeyModel.train(docs.select(language_key(fold), text), path)
        scoring_key = language_key(~fold)

    def compute_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, alnum_word_bytes = _compute_text_stats(batch["text"])
        keys = {"doc_id": batch["doc_id"], "band": batch["band"]}
        return pa.record_batch({**keys, **counts, "spoken_bytes": alnum_word_bytes})

    texts = docs.select(
        col("doc_id").cast("long"), language_key().alias("band"), scoring_key, text
    )
    schema = ", ".join(
        f"{name} long" for name in ("doc_id", "band", *COUNT_COLUMNS, "spoken_bytes")
    )
    is_repetitive = f"100 * n_repeat_words > {config.repeated_percent} * n_words"
    fails_rules = f"n_words < {config.least_words} OR {is_repetitive}"
    log_perplexity = f"surprise / greatest(spoken_bytes / {_WORD_BYTES}, 1)"
    scored = model.score(texts, compute_stats, schema, broadcast_bytes).withColumns(
        {"surprise": expr(log_perplexity), "base_failed": expr(fails_rules)}
    )

    with_bounds = salted_join(
        scored, materialize(_perplexity_bands(scored, config)), "band", "doc_id", "left"
    )
    return with_bounds.selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "NOT base_failed AND surprise BETWEEN low AND high AS kept",
        "exp(surprise) AS perplexity",
        "exp(low) AS least_perplexity",
        "exp(high) AS most_perplexity",
        "surprise AS log_perplexity",
    )


def _perplexity_bands(scored: DataFrame, config: QualityConfig) -> DataFrame:
    """Compute the lower and upper log-perplexity bounds for each language.

    Values of any magnitude are rounded to about 0.1% to keep the percentile histogram small.
    """
    rounded = expm1(F.round(log1p("surprise"), 3))
    iqr = f"greatest(quartiles[1] - quartiles[0], {config.least_spread}D, quartiles[1] / 50)"
    return (
        scored.filter("NOT base_failed")
        .groupBy("band")
        .agg(percentile(rounded, [0.25, 0.75]).alias("quartiles"))
        .selectExpr(
            "band",
            f"quartiles[0] - {config.below}D * {iqr} AS low",
            f"quartiles[1] + {config.above}D * {iqr} AS high",
        )
    )


def _compute_text_stats(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return each text's five counts and the padded bytes of its words with a letter or digit."""

    def count_per_text(mask: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets(sizes)))

    def encode_per_text(values: pa.Array, sizes: np.ndarray) -> np.ndarray:
        return combine(
            parent_indices(sizes) << 32 | values.dictionary_encode().indices.to_numpy()
        )

    words, n_words = split_words(texts)
    word_chars = np.diff(offsets(pc.utf8_length(words).to_numpy())[offsets(n_words)])
    words = words.dictionary_encode()
    has_alnum = np.asarray(pc.match_substring_regex(words.dictionary, r"[\pL\pN]"))
    padded_bytes = (
        has_alnum * np.maximum(byte_lengths(words.dictionary), _WORD_BYTES)
    )[words.indices]

    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    n_symbols = count_per_text(
        is_symbol[from_binary(texts, np.uint8)], byte_lengths(texts)
    )

    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    n_lines = line_lists.value_lengths().to_numpy()
    has_word = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    n_dup_lines = count_per_text(
        has_word & ~is_first_occurrence(encode_per_text(lines, n_lines)), n_lines
    )

    starts, _ = window_starts(n_words, _REPEAT_WINDOW)
    ngram_hashes = window_hashes(encode_per_text(words, n_words), range(_REPEAT_WINDOW))
    in_repeat = np.zeros(len(words), bool)
    in_repeat[
        starts[is_duplicated(ngram_hashes[starts]), None] + np.arange(_REPEAT_WINDOW)
    ] = True

    counts = (
        n_words,
        word_chars,
        n_symbols,
        n_dup_lines,
        count_per_text(in_repeat, n_words),
    )
    return dict(zip(COUNT_COLUMNS, counts, strict=True)), np.diff(
        offsets(padded_bytes)[offsets(n_words)]
    )
