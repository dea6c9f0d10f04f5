"""Test line deduplication against a reference SimHash and an all-pairs comparison."""

from __future__ import annotations

import re
from functools import cache
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from sealbook.llm import lines as line_dedup
from sealbook.llm import queries
from sealbook.llm.lines import LineMatchingConfig, dedup_lines, drop_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    as_rows,
    replace_words,
    reference_components,
    documents,
    enumerate_docs,
    random_words,
)
from tests.llm.steps import capture_materialized_steps
from tests.support.compare import assert_same_rows


def normalise_line(line):
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@cache
def blocks_of(words, matching=LineMatchingConfig()):
    """Compute a line's SimHash blocking keys, one bit at a time."""
    hashes = {xxh64_intdigest(word.encode(), 42) for word in words}
    blocks = set()
    sizes = (int(len(hashes) * matching.similarity), len(hashes))
    min_band, max_band = (
        max((size // matching.quorum).bit_length() - 1, 1) for size in sizes
    )
    for band in range(min_band, max_band + 1):
        for block in range(matching.blocks):
            slice_index, bucket = divmod(block, 2**band)
            bucket_hashes = [
                h for h in hashes if (h >> slice_index * band) % 2**band == bucket
            ]
            if (
                min(matching.quorum, max(len(hashes) // 2, 2))
                <= len(bucket_hashes)
                <= 15
            ):
                bit_counts = (
                    sum(h >> bit & 1 for h in bucket_hashes)
                    for bit in range(48)
                    if bit % 4 < 3
                )
                blocks.add(
                    (
                        band,
                        block,
                        len(bucket_hashes),
                        *(2 * count > len(bucket_hashes) for count in bit_counts),
                    )
                )
    return {None} if matching.exhaustive else blocks or {words}


@pytest.mark.parametrize(
    ("matching", "percent"),
    [
        (LineMatchingConfig(), 80),
        (LineMatchingConfig(exhaustive=True), 80),
        (LineMatchingConfig(0.6, exhaustive=True), 60),
    ],
    ids=["on shared blocks", "of all pairs", "of all pairs, loosely"],
)
def test_finds_all_candidate_pairs_meeting_edit_similarity_threshold(
    spark, matching, percent
):
    rng, lines = Random(1), []
    for seed in range(120):
        words = random_words(seed, 1 + seed % 30)
        if seed % 7 == 0:
            words = rng.choices(words[:3], k=len(words))
        edited = list(words)
        for n in range(len(words) * (100 - percent) // 100 + rng.randrange(2)):
            position = rng.randrange(len(edited))
            edited[position : position + 1] = rng.choice(
                [[], [f"x{n}"], [f"x{n}", edited[position]]]
            )
        lines += [words, edited or words]
    for length in (4, 5, 8, 10, 20, 40):
        words, other_words = random_words(200 + length, length), random_words(
            300 + length, length
        )
        lines += [words, replace_words(words, *range(2, length, 5))]
        lines += [
            other_words,
            [word for n, word in enumerate(other_words) if n % 5 != 2],
        ]

    def is_match(left, right):
        left, right = lines[left], lines[right]
        max_edits = max(len(left), len(right)) * (100 - percent) // 100
        if blocks_of(tuple(left), matching).isdisjoint(
            blocks_of(tuple(right), matching)
        ):
            return False
        return (
            not set(left).isdisjoint(right) and edit_distance(left, right) <= max_edits
        )

    expected_ids = {
        min(component)
        for component in reference_components(range(len(lines)), is_match).values()
    }
    assert len(lines) / 3 < len(expected_ids) < len(lines) - 60
    docs = enumerate_docs(lines)
    deduped_df = drop_duplicate_lines(documents(spark, docs), matching)
    assert_same_rows(deduped_df, as_rows(docs[n] for n in expected_ids))


def test_near_duplicate_recall_on_sample_is_at_least_90_percent(spark, sample):
    docs_df = queries.read_table(spark, sample, "documents")
    lines = [
        normalise_line(line)
        for row in docs_df.collect()
        for line in (row.text or "").split("\n")
    ]
    n_exact_duplicates = sum(map(bool, lines)) - len(set(lines) - {()})
    results = queries.line_dedup(spark, sample), dedup_lines(
        docs_df, LineMatchingConfig(exhaustive=True)
    )
    n_found, n_exhaustive = (
        df.agg(F.sum("n_removed")).first()[0] - n_exact_duplicates for df in results
    )
    assert 100 < 0.9 * n_exhaustive <= n_found <= n_exhaustive


def test_keeps_first_occurrence_per_connected_component(spark):
    lines = []
    for seed in range(12):
        words = random_words(seed, 10 + 5 * (seed % 3))
        chain = (replace_words(words, *range(n_edits)) for n_edits in (0, 2, 4, 9))
        lines += map(" ".join, [*chain, words[1:] + ["more"], words[::-1]])
        lines.append(" -- ".join(words).upper() + "!\r")
    docs = [
        (n, "\n".join([*lines[n::9], "", "* * *", "Shared footer"])) for n in range(9)
    ]
    docs += [(9, "shared, FOOTER.\nshared footer"), *EDGE_CASE_DOCS]

    occurrences = {}
    for doc_id, text in docs:
        for line_number, line in enumerate((text or "").split("\n")):
            rank = crc32(text.encode()) if doc_id is None and text else doc_id
            occurrences.setdefault(normalise_line(line), []).append(
                (rank, line_number, text)
            )
    del occurrences[()]

    def is_match(left, right):
        shared_blocks = blocks_of(left) & blocks_of(right)
        return shared_blocks and 5 * edit_distance(left, right) <= max(
            len(left), len(right)
        )

    components = reference_components(occurrences, is_match).values()
    first_occurrences = {
        min(occurrence for key in component for occurrence in occurrences[key])[1:]
        for component in components
    }
    assert len(first_occurrences) < len(occurrences) - 12

    def build_expected_row(row):
        doc_lines = [] if row["text"] is None else row["text"].split("\n")
        retained_lines = [
            x
            for n, x in enumerate(doc_lines)
            if not normalise_line(x) or (n, row["text"]) in first_occurrences
        ]
        counts = {
            "n_lines": len(doc_lines),
            "n_removed": len(doc_lines) - len(retained_lines),
        }
        return row | counts | {"text": row["text"] and "\n".join(retained_lines)}

    assert_same_rows(
        dedup_lines(documents(spark, docs)), map(build_expected_row, as_rows(docs))
    )


def test_drops_emptied_rows_and_handles_long_texts_without_python_udfs(spark, capsys):
    long_line = random_words(1, 40_000)
    multiline_text = "\n".join(f"verse{n}" for n in range(20_000))
    retained_docs = [(1, " ".join(long_line)), (2, multiline_text), *EDGE_CASE_DOCS]
    emptied_docs = [
        (3, " ".join(replace_words(long_line, 39_999))),
        (4, "verse7\n\n---"),
    ]
    emptied_docs += [(5, " ".join(["inserted", *long_line]))]
    deduped_df = drop_duplicate_lines(documents(spark, retained_docs + emptied_docs))
    assert_same_rows(deduped_df, as_rows(retained_docs))
    deduped_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_edit_similarity_is_exact_across_chunks_and_at_threshold(spark):
    long_text = "".join(map(chr, range(0x4E00, 0x4E00 + 500)))
    pairs = [
        ("abcde", "abcdX"),
        ("abcd", "abcX"),
        (long_text, long_text[100:]),
        (long_text, long_text[101:]),
    ]
    match_cols = (
        LineMatchingConfig().words_are_near(lit(left), lit(right))
        for left, right in pairs
    )
    assert tuple(spark.range(1).select(*match_cols).first()) == (
        True,
        False,
        True,
        False,
    )


def test_blocks_are_materialized_per_line_and_shuffled_once(
    spark, monkeypatch, no_broadcast
):
    common_words = random_words(0, 30)
    unique_lines = [random_words(seed, 27 + seed % 4) for seed in range(1, 1_500)]
    duplicate_lines = [[*common_words, "!" * n] for n in range(1, 1_200)]
    steps = capture_materialized_steps(monkeypatch, line_dedup)
    docs = enumerate_docs([*unique_lines, *duplicate_lines])
    assert_same_rows(
        drop_duplicate_lines(documents(spark, docs)),
        as_rows(docs[: len(unique_lines) + 1]),
    )
    (n_hashed_lines, _), (n_shared_blocks, plan) = steps[:2]
    assert n_hashed_lines == len(docs)
    assert n_shared_blocks == len(duplicate_lines) * len(blocks_of(tuple(common_words)))
    assert "SortMergeJoin" not in plan


def test_rejects_zero_similarity():
    with pytest.raises(ValueError, match="above 0"):
        LineMatchingConfig(similarity=0)
