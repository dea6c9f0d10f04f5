"""Test that deletion variants find the same components as an all-pairs fingerprint comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sealbook.llm import linking, queries
from sealbook.llm.corpus import workspace
from sealbook.llm.simhash import (
    SimHashConfig,
    drop_simhash_duplicates,
    group_near_duplicates,
    simhash_components,
)
from sealbook.model import LONG, struct_of
from sealbook.session import local_frame
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    as_rows,
    replace_words,
    reference_components,
    documents,
    enumerate_docs,
    random_words,
    split_words,
)
from tests.support.compare import assert_same_rows, group_rows, read_table, collect_rows


def reference_fingerprint(text, shingle_size):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - shingle_size, 0) + 1 if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + shingle_size]), 42) for n in starts],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_components(docs, shingle_size):
    fingerprints = [reference_fingerprint(text, shingle_size) for _, text in docs]
    components = reference_components(
        set(fingerprints), lambda a, b: (a ^ b).bit_count() <= 3
    )
    doc_fingerprints = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(docs, fingerprints, strict=True)
    ]
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            n
            for n, other in doc_fingerprints
            if n is not None and other in components[fingerprint]
        ]
        yield {
            "doc_id": doc_id,
            "fingerprint": fingerprint,
            "component_id": min(ids, default=None),
        }


def assert_groups_match_reference(spark, fingerprints, distance):
    rows = [(value - 2**63, 0) for value in fingerprints]
    nodes_df = local_frame(spark, rows, struct_of(node=LONG, rank=LONG)).coalesce(2)
    with workspace(spark) as materialize:
        actual = group_rows(
            collect_rows(
                group_near_duplicates(
                    nodes_df, SimHashConfig(distance=distance), materialize
                )
            ),
            "group",
        )
    groups = {
        frozenset(row["node"] + 2**63 for row in rows)
        for _, rows in actual
        if len(rows) > 1
    }
    expected = reference_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )
    assert groups == {frozenset(group) for group in expected.values() if len(group) > 1}


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_finds_all_near_duplicates_regardless_of_which_bits_differ(spark, distance):
    rng, fingerprints = Random(distance), set()
    for _ in range(150):
        fingerprints.add(last := rng.getrandbits(64))
        for n_flips in (distance, distance + 1, rng.randint(1, distance)):
            fingerprints.add(
                last := last ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            )
    assert_groups_match_reference(spark, fingerprints, distance)


def test_skewed_segment_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(5)
    fingerprints = set()
    pair_counts = []
    for _ in range(700):
        fingerprints.add(base := 0x9E3779B9 << 32 | rng.getrandbits(32))
        fingerprints.add(
            base ^ sum(1 << bit for bit in rng.sample(range(36), rng.randint(2, 4)))
        )
    pairs_across_groups = linking._pairs_across_groups

    def spy_on_pairs(members, link_condition):
        pair_counts.append(pairs_across_groups(members, lambda a, b: a != b).count())
        return pairs_across_groups(members, link_condition)

    monkeypatch.setattr(linking, "_pairs_across_groups", spy_on_pairs)
    assert_groups_match_reference(spark, fingerprints, distance=3)
    assert 0 < sum(pair_counts) < 15 * len(fingerprints)


def test_components_match_all_pairs_reference(spark, no_broadcast):
    short_doc = random_words(1, 400)
    long_doc = random_words(2, 70_000)
    texts = [
        replace_words(short_doc, *range(n, 400, 50 + n * 9), tag=n) for n in range(40)
    ]
    texts += [
        long_doc,
        long_doc[1:],
        ["Two", "words"],
        ["two", "WORDS"],
        ["É"],
        ["é"],
        ["tied", *"bit"],
    ]
    docs = [*enumerate_docs(texts), (99, "again " * 70_000), *EDGE_CASE_DOCS]
    actual = collect_rows(
        simhash_components(documents(spark, docs), SimHashConfig(words=3))
    )
    unsigned_rows = (
        row | {"fingerprint": row["fingerprint"] % 2**64} for row in actual
    )
    assert_same_rows(unsigned_rows, reference_simhash_components(docs, 3))


def test_dedup_keeps_first_document_per_group_with_all_columns(spark):
    words = random_words(1, 3_000)
    duplicates = enumerate_docs([words, words, replace_words(words, 100)]) + [
        (None, " ".join(words))
    ]
    deduped_df = drop_simhash_duplicates(
        documents(spark, duplicates[::-1] + EDGE_CASE_DOCS)
    )
    assert_same_rows(
        deduped_df, as_rows([duplicates[0], EDGE_CASE_DOCS[2], *EDGE_CASE_DOCS[4:]])
    )


def test_job_matches_reference_on_sample_data(spark, sample):
    docs = [(row["doc_id"], row["text"]) for row in read_table(sample, "documents")]
    expected = (
        row | {"fingerprint": f"{row['fingerprint']:016x}"}
        for row in reference_simhash_components(docs, 3)
    )
    assert_same_rows(queries.simhash_dedup(spark, sample), expected)
