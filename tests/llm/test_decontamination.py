"""Test spaced-seed overlap detection against a brute-force sliding-window search."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest

from sealbook.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
    find_unsearchable_items,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    as_rows,
    replace_words,
    documents,
    enumerate_docs,
    random_words,
)
from tests.support.compare import assert_same_rows


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_contamination(docs, items):
    for doc_id, text in docs:
        doc_tokens = re.findall(r"[^\W_]+", (text or "").lower())
        for item_id, item in items:
            item_tokens = item.split()
            window = min(len(item_tokens), 13)
            max_mismatches = (window >= 7) + (window == 13)
            for shift in range(-len(item_tokens), len(doc_tokens)):
                aligned = range(
                    max(shift, 0), min(len(doc_tokens), len(item_tokens) + shift)
                )
                mismatches = [doc_tokens[n] != item_tokens[n - shift] for n in aligned]
                starts = range(len(mismatches) - window + 1)
                if match_starts := [
                    n
                    for n in starts
                    if sum(mismatches[n : n + window]) <= max_mismatches
                ]:
                    yield {
                        "doc_id": doc_id,
                        "item_id": item_id,
                        "start": aligned[match_starts[0]],
                        "end": aligned[match_starts[-1]] + window,
                        "substituted": sum(
                            mismatches[match_starts[0] : match_starts[-1] + window]
                        ),
                    }


@pytest.mark.parametrize("broadcast_tokens", [10**6, 0], ids=["broadcast", "shuffled"])
def test_overlaps_match_sliding_window_reference(spark, no_broadcast, broadcast_tokens):
    window_item = random_words(1, 13)
    long_item = random_words(2, 60)
    short_item = random_words(3, 8)
    rng = Random(4)
    items = enumerate_docs(
        [window_item, long_item, short_item, rng.choices("ab", k=40)]
    )
    texts = [
        replace_words(window_item, *positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    texts += [
        random_words(5, 9) + replace_words(long_item, *range(4, 60, 5)),
        long_item[47:] + long_item[:13],
        long_item[20:32],
    ]
    texts += [
        ["so", *short_item],
        replace_words(short_item, 7),
        *(rng.choices("ab", k=80) for _ in range(4)),
    ]
    docs = [
        *enumerate_docs(texts),
        (None, '"' + ",\n".join(long_item).upper()),
        *EDGE_CASE_DOCS,
    ]
    seeds = SpacedSeeds(broadcast_tokens=broadcast_tokens)
    overlaps_df = find_benchmark_overlaps(
        documents(spark, docs), make_benchmark_df(spark, items * 2), seeds
    )
    assert_same_rows(
        overlaps_df.drop("doc", "variant"), reference_contamination(docs, items)
    )


def test_matches_short_items_and_reports_unsearchable_items(spark, caplog):
    phrases = [random_words(length, length) for length in range(4, 13)]
    edits = [(), *((n,) for n in range(12)), (0, 4)]
    docs = enumerate_docs(
        ["so", *replace_words(phrase, *positions)]
        for phrase in phrases
        for positions in edits
    )
    too_short, *items = enumerate_docs(phrases)
    benchmark_df = make_benchmark_df(spark, [too_short, *items, (99, None)])
    overlaps_df = find_benchmark_overlaps(documents(spark, docs), benchmark_df)
    assert_same_rows(
        overlaps_df.drop("doc", "variant"), reference_contamination(docs, items)
    )
    assert sorted(
        row.item_id for row in find_unsearchable_items(benchmark_df).collect()
    ) == [0, 99]
    assert "2 benchmark items are too short" in caplog.text


def test_checks_full_text_of_each_row_independently(spark):
    question = " ".join(random_words(1, 30))
    null_id_item = " ".join(random_words(2, 20))
    benchmark_df = make_benchmark_df(
        spark, [(7, question), (None, null_id_item), (8, None), (9, "the very same")]
    )
    long_text = " ".join(random_words(3, 100_000))
    contaminated = {
        (1, f"{long_text} {question}"): ([7], 30),
        (-5, null_id_item): ([], 20),
    }
    docs = [*contaminated, *contaminated, *EDGE_CASE_DOCS]
    expected = (
        {"doc_id": doc[0], "contaminated": doc in contaminated}
        | dict(
            zip(
                ("item_ids", "longest_overlap"),
                contaminated.get(doc, ([], 0)),
                strict=True,
            )
        )
        for doc in docs
    )
    assert_same_rows(
        contamination_report(documents(spark, docs), benchmark_df), expected
    )
    assert_same_rows(
        drop_contaminated(documents(spark, docs), benchmark_df), as_rows(EDGE_CASE_DOCS)
    )


def test_empty_benchmark_drops_no_rows(spark):
    clean_df = drop_contaminated(
        documents(spark, EDGE_CASE_DOCS), make_benchmark_df(spark, [])
    )
    assert_same_rows(clean_df, as_rows(EDGE_CASE_DOCS))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("1111111", "111010111"))
