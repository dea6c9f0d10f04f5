"""Test the modified Kneser-Ney language model and per-language outlier filtering."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from sealbook.llm.corpus import text_or_empty
from sealbook.llm.kneser_ney import KneserNeyModel, language_key
from sealbook.llm.quality import COUNT_COLUMNS, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    enumerate_docs,
    random_words,
    split_words,
)
from tests.support.compare import assert_same_rows, select_columns, collect_rows


def ngrams(text, order):
    symbols = b"\xff" * (order - 1) + (text or "").encode() + b"\xfe"
    return [symbols[n : n + order] for n in range(len(symbols) - order + 1)]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of Chen and Goodman's recursive formula."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for length in range(order, 0, -1):
            n, self.discounts[length] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                scale = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3)]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[length]
                )
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += count if ngram[1:2] == b"\xff" else 1
            counts = lower_order_counts

    def probability(self, ngram):
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (counts := self.after[ngram[:-1]]):
            return backoff_prob
        discounts = Counter(
            {byte: self.discounts[len(ngram)][min(n, 3)] for byte, n in counts.items()}
        )
        return (
            counts[ngram[-1]] - discounts[ngram[-1]] + discounts.total() * backoff_prob
        ) / counts.total()

    def surprise(self, text):
        return -sum(
            math.log(self.probability(ngram)) for ngram in ngrams(text, self.order)
        )


def with_language_column(df):
    return df.withColumn("lang", expr("get(array('a', 'b'), int(pmod(doc_id, 3)))"))


def speech(number, length=80):
    """Generate words in one of three synthetic languages that differ in entropy."""
    rng = Random(number)
    syllables = [c + v for c in "ktmsrlnp"[: 2 + 3 * (number % 3)] for v in "aeio"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)]


def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, configure, tmp_path
):
    def get_language_index(doc):
        return 2 if doc[0] is None else doc[0] % 3

    def make_texts_df(rows):
        return with_language_column(documents(spark, rows)).select(
            "doc_id", language_key(), text_or_empty()
        )

    def select_output_columns(batch):
        return batch.select(["doc_id", "text"])

    train_docs = enumerate_docs(speech(n, 30) for n in range(30)) + EDGE_CASE_DOCS
    docs = [
        *train_docs,
        (30, "kate never saw these bytes: ø"),
        (31, " ".join(speech(99))),
    ]
    path = str(tmp_path / "model")
    KneserNeyModel.train(make_texts_df(train_docs), path, order=4, shard_entries=500)
    model = KneserNeyModel.open(spark, path)
    assert max(model.entries.values()) > 500
    all_tiers, some_tiers, no_tiers = (
        model.common_tiers(limit) for limit in (1 << 20, 20_000, 0)
    )
    assert len(model.entries) == len(all_tiers) > len(some_tiers) > len(no_tiers) == 0
    assert some_tiers == all_tiers[: len(some_tiers)] and some_tiers[0] == max(
        model.entries
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    reference_models = [
        ReferenceKneserNeyModel(
            [doc[1] for doc in train_docs if get_language_index(doc) == n], 4
        )
        for n in range(3)
    ]
    expected = {
        (doc[0], doc[1] or ""): reference_models[get_language_index(doc)].surprise(
            doc[1]
        )
        for doc in docs
    }
    for limit in (1 << 20, 20_000, 0):
        scored_rows = model.score(
            make_texts_df(docs),
            select_output_columns,
            "doc_id long, text string",
            limit,
        ).collect()
        assert len(scored_rows) == len(docs)
        assert {row[:2]: row.surprise for row in scored_rows} == pytest.approx(
            expected, rel=1e-5
        )


def reference_text_stats(doc_id, text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    nonblank_lines = [line for line in lines if split_words(line)]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_match_reference_and_only_per_language_outliers_are_rejected(spark):
    normal_docs = enumerate_docs(
        [*map(speech, range(300)), speech(300, 30_000), speech(301, 50)]
    )
    outliers = [
        (400, " ".join(random_words(1, 80))),
        (401, " ".join(word[:2] for word in speech(2))),
        (402, " ".join(speech(5))),
    ]
    boundary_docs = [
        (500, "a # b\n\n \na # b\n \n<x>|&\na # b \n$%*"),
        (501, " ".join(speech(0, 49))),
        *(
            (502 + n, " ".join(random_words(2, 15 + n) * 2 + random_words(3, 30)))
            for n in (0, 1)
        ),
    ]
    docs = normal_docs + outliers + boundary_docs + EDGE_CASE_DOCS
    rows = collect_rows(evaluate_quality(with_language_column(documents(spark, docs))))
    expected = [reference_text_stats(*doc) for doc in docs]
    assert_same_rows(
        select_columns(rows, ["doc_id", *COUNT_COLUMNS, "base_failed"]), expected
    )

    rows_by_id = {row["doc_id"]: row for row in rows}
    assert all(row["kept"] is False for row in rows if row["base_failed"])
    assert sum(rows_by_id[doc_id]["kept"] for doc_id, _ in normal_docs) >= 0.99 * len(
        normal_docs
    )
    assert not any(
        rows_by_id[n]["kept"] or rows_by_id[n]["base_failed"] for n, _ in outliers
    )
    assert rows_by_id[401]["perplexity"] < rows_by_id[401]["least_perplexity"]
    assert rows_by_id[402]["perplexity"] > rows_by_id[402]["most_perplexity"]


def test_keeps_scripts_without_spaces_regardless_of_line_length(spark):
    def make_cjk_text(seed, width):
        chars = Random(seed).choices("山川日月火水木金", k=55 * width)
        return "\n".join(
            "".join(chars[n : n + width]) for n in range(0, len(chars), width)
        )

    docs = [(n, make_cjk_text(n, 100 if n % 6 else 900)) for n in range(36)]
    rows = collect_rows(evaluate_quality(documents(spark, docs)))
    assert all(row["kept"] and math.isfinite(row["perplexity"]) for row in rows)
