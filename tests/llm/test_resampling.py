"""Test that counting n-grams per distinct line and line boundary matches a brute-force count."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest

from sealbook.llm import queries
from sealbook.llm.resampling import ResamplingConfig, importance_report, resample
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    as_rows,
    documents,
    random_values_for_id,
    enumerate_docs,
    random_words,
)
from tests.support.compare import assert_same_rows, read_table

# Covers shared lines, lines without words, and n-grams that span several line breaks.
MULTILINE_DOCS = [
    (100 + n, f"Shared, HEAD\n{body}\n\n--\nÉ\nx_y\r\n{body}\nshared head\n")
    for n, body in enumerate_docs(random_words(n % 20, n % 9) for n in range(40))
]


def reference_importance_report(docs, target, config):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        lengths = range(1, config.order + 1)
        ngrams = (words[i : i + n] for n in lengths for i in range(len(words) - n + 1))
        return [crc32(b" ".join(ngram)) % config.buckets for ngram in ngrams]

    buckets_by_text = {text: hash_ngrams(text) for _, text in docs}
    source_counts = Counter(
        bucket for _, text in docs for bucket in buckets_by_text[text]
    )
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    ratios = {
        b: (target_counts[b] + 1)
        * source_total
        / ((source_counts[b] + 1) * target_total)
        for b in source_counts
    }
    log_ratios = {bucket: floor(1000 * log(ratio)) for bucket, ratio in ratios.items()}

    rows, candidates = {}, []
    for doc_id, text in set(docs):
        doc_key = crc32((text or "").encode()) if doc_id is None else doc_id
        buckets = buckets_by_text[text]
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        score = weight + floor(
            -1000
            * log(-log((random_values_for_id(config.seed, doc_key)[0] + 0.5) / 2**32))
        )
        row = {
            "doc_id": doc_id,
            "n_features": len(buckets),
            "weight": weight,
            "score": score,
        }
        rows[doc_id, text] = row | {"rank": None}
        if len(tokenize(text)) >= config.least_words:
            candidates.append((-score, doc_key, (doc_id, text)))
    sampled = sorted(candidates)[: len(candidates) * config.percent // 100]
    for rank, (*_, doc) in enumerate(sampled, start=1):
        rows[doc]["rank"] = rank
    return [rows[doc] for doc in docs]


def test_trigram_report_matches_reference_on_multiline_and_edge_case_docs(
    spark, no_broadcast
):
    config = ResamplingConfig(percent=60, order=3, buckets=70_000, least_words=5)
    docs = [
        *MULTILINE_DOCS,
        *MULTILINE_DOCS[:3],
        (1, "\n".join(random_words(1, 30_000))),
        *EDGE_CASE_DOCS,
    ]
    target = [None, "", "shared\nhead x", *(text for _, text in MULTILINE_DOCS[::7])]
    report_df = importance_report(
        documents(spark, docs), documents(spark, enumerate(target)), config
    )
    assert_same_rows(report_df, reference_importance_report(docs, target, config))


def test_resample_breaks_ties_by_lowest_id_and_leaves_rows_unchanged(spark):
    config = ResamplingConfig(percent=50, least_words=1)
    docs = [(n, "alike") for n in range(3_001)]
    expected = reference_importance_report(docs, [], config)
    assert len({row["score"] for row in expected}) < 2_500
    sampled_df = resample(documents(spark, docs), documents(spark, []), config)
    assert_same_rows(
        sampled_df, as_rows(docs[row["doc_id"]] for row in expected if row["rank"])
    )


def test_job_matches_reference_on_sample_data(spark, sample):
    docs = [(row["doc_id"], row["text"]) for row in read_table(sample, "documents")]
    target = [row["text"] for row in read_table(sample, "benchmark")]
    expected = reference_importance_report(
        docs, target, ResamplingConfig(25, 7, 2, 10_000, 20)
    )
    assert_same_rows(queries.importance_resampling(spark, sample), expected)


def test_config_rejects_percent_above_100():
    with pytest.raises(ValueError, match="percent"):
        ResamplingConfig(percent=101)
