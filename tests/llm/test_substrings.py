"""Test substring deduplication against a brute-force count of every sliding window."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from sealbook.llm.parcels import EntryCodec
from sealbook.llm.substrings import level_lengths, remove_repeated_passages
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    as_rows,
    replace_words,
    documents,
    enumerate_docs,
    random_words,
    split_words,
)
from tests.support.compare import assert_same_rows, select_columns, collect_rows


def reference_substring_dedup(docs, window):
    def extract_windows(words):
        return [" ".join(words[n : n + window]) for n in range(len(words) - window + 1)]

    counts = Counter(
        passage for _, text in docs for passage in extract_windows(split_words(text))
    )
    for doc_id, text in docs:
        words = split_words(text)
        starts = [
            n for n, passage in enumerate(extract_windows(words)) if counts[passage] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        remaining = [word for n, word in enumerate(words) if n not in removed]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed),
            "rest": remaining,
        }


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(n) for n in (1, 14, 35, 64)] == [
        [1],
        [14],
        [9, 18, 35],
        [8, 16, 32, 64],
    ]
    with pytest.raises(ValueError, match="at least one word"):
        level_lengths(0)


def test_removes_exactly_the_words_in_duplicate_windows(spark):
    passage = random_words(1, 35)
    long_doc = random_words(2, 70_000)
    rng = Random(3)
    texts = [
        random_words(4, 20) + passage,
        passage + random_words(5, 20),
        ["one", *passage[:34], "short"],
        replace_words(passage, 17),
        [word.upper() for word in passage],
        long_doc,
        long_doc[65_500:65_600],
        random_words(6, 40) * 2,
        ["echo"] * 36,
        ["once"] * 35,
        *(rng.choices("ab", [9, 1], k=300) for _ in range(5)),
    ]
    duplicate_rows = [(99, " ".join(random_words(7, 35)))] * 5 + [
        (None, "\n\t".join(passage))
    ]
    docs = enumerate_docs(texts) + duplicate_rows + EDGE_CASE_DOCS
    rows = collect_rows(remove_repeated_passages(documents(spark, docs), window=35))
    actual = [row | {"rest": split_words(row["text"])} for row in rows]
    assert_same_rows(
        select_columns(actual, ["doc_id", "n_words", "n_removed", "rest"]),
        reference_substring_dedup(docs, 35),
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_preserves_whitespace_outside_spans_and_overwrites_conflicting_output_column(
    spark,
):
    df = documents(spark, [(1, " Keep\n\nthis  a b c and\tthat"), (2, "a\nb\nc")])
    deduped_df = remove_repeated_passages(
        df.withColumnRenamed("row", "N_WORDS"), window=3
    )
    assert deduped_df.orderBy("doc_id").select(
        "text", "n_words", "removed"
    ).collect() == [
        (" Keep\n\nthis  and\tthat", 7, [(2, 5)]),
        ("", 3, [(0, 3)]),
    ]


@pytest.mark.parametrize(
    "docs",
    [[], enumerate_docs([random_words(1, 90)]) + EDGE_CASE_DOCS],
    ids=["empty", "odd"],
)
def test_rows_are_unchanged_without_duplicate_candidates(spark, docs):
    df = documents(spark, docs)
    deduped_df = remove_repeated_passages(df).drop("n_words", "n_removed", "removed")
    assert_same_rows(deduped_df, as_rows(docs))


def test_hot_key_is_spread_across_buckets_and_still_matched():
    codec = EntryCodec(key="u8", entry="i8")
    rng = np.random.default_rng(1)
    keys = rng.integers(1, 2**63, (200, 300), np.uint64)
    keys[1:, :100] = keys[0, 0] = 0
    blocks = (
        {"key": row, "entry": np.arange(300) + 300 * n} for n, row in enumerate(keys)
    )
    packed = pa.concat_tables(codec.pack_for_matching(block, 16) for block in blocks)
    buckets = [packed.filter(pc.equal(packed["bucket"], n)) for n in range(16)]
    assert max(len(codec.unpack(bucket)["key"]) for bucket in buckets) < keys.size / 10
    matched = {
        entry for bucket in buckets for entry in codec.unpack_matches(bucket)["entry"]
    }
    assert matched == set(np.flatnonzero(keys == 0))
