"""Test the Jaccard similarity join's connected components against an all-pairs comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sealbook.llm import linking
from sealbook.llm.jaccard import (
    ShingleJoinConfig,
    drop_near_duplicates,
    jaccard_components,
)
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
from tests.support.compare import assert_same_rows


def reference_shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - size, 0) + 1 if words else 0)
    return frozenset(tuple(words[start : start + size]) for start in starts)


@given(
    st.integers(1, 400),
    st.sampled_from([50, 80, 85, 100]),
    st.floats(0, 1),
    st.integers(0),
)
@settings(deadline=None, database=None, max_examples=300)
def test_sets_at_threshold_share_a_blocking_key_after_pruning(
    n_common, percent, split, seed
):
    rng = np.random.default_rng(seed)
    n_differing = n_common * 100 // percent - n_common
    tokens = rng.integers(1, 2**64, n_common + n_differing, np.uint64)
    left = tokens[: n_common + int(split * n_differing)]
    right = tokens[int(split * n_differing) :]
    sizes = np.array([len(left), len(right)])
    blocks = ShingleJoinConfig(threshold=percent / 100).blocks(
        np.concatenate([left, right]), sizes
    )
    keys = [set(blocks["key"][blocks["row"] == row]) for row in (0, 1)]

    # In the worst case, the shared blocking keys are the most frequent and are pruned first.
    def get_unpruned_keys(row, band):
        mask = (blocks["row"] == row) & (blocks["band"] == band)
        shared_keys = sorted(set(blocks["key"][mask]) & keys[1 - row])
        return set(shared_keys[blocks["spare"][mask].max(initial=0) :])

    assert any(
        get_unpruned_keys(0, band) & get_unpruned_keys(1, band)
        for band in set(blocks["band"])
    )


def test_components_match_all_pairs_reference(spark):
    rng = Random(1)
    template = random_words(1, 120)
    long_text = random_words(2, 30_000)
    texts = [
        long_text,
        replace_words(long_text, *range(0, 30_000, 100)),
        ["Tiny", "text"],
        ["tiny", "TEXT"],
    ]
    texts += [
        ["tiny"],
        ["É"],
        ["é"],
        random_words(3, 20),
        random_words(3, 23),
        random_words(4, 19),
        random_words(4, 22),
    ]
    texts += [random_words(5, length) for length in range(40, 400, 7)]
    texts += [template + random_words(100 + n, rng.randrange(5, 30)) for n in range(60)]
    texts += [
        replace_words(random_words(6, 150), *rng.sample(range(150), n % 5), tag=n)
        for n in range(60)
    ]
    docs = enumerate_docs(rng.sample(texts, len(texts))) + [
        (None, "tiny\ntext"),
        *EDGE_CASE_DOCS,
    ]

    shingle_sets = {text: reference_shingles(text, 4) for _, text in docs}
    components = reference_components(
        set(shingle_sets.values()), lambda a, b: 100 * len(a & b) >= 85 * len(a | b)
    )

    def build_expected_row(doc_id, text):
        member_ids = [
            n
            for n, other in docs
            if n is not None and shingle_sets[other] in components[shingle_sets[text]]
        ]
        component_id = min(member_ids, default=None) if shingle_sets[text] else doc_id
        return {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[text]),
            "component_id": component_id,
        }

    components_df = jaccard_components(
        documents(spark, docs), ShingleJoinConfig(words=4, threshold=0.85)
    )
    assert_same_rows(components_df, [build_expected_row(*doc) for doc in docs])


def test_finds_near_duplicates_among_many_docs_sharing_a_template(spark):
    template = random_words(1, 200)
    texts = [template + random_words(100 + n, 19 + n % 3) for n in range(400)]
    texts += [replace_words(text, 218) for text in texts[:5]] + [
        template + random_words(n, 17) for n in (2, 3)
    ]
    shingle_sets = [reference_shingles(text, 4) for _, text in enumerate_docs(texts)]
    common = shingle_sets[0] & shingle_sets[1]
    residuals = [shingles - common for shingles in shingle_sets]

    def is_match(a, b):
        return 100 * (len(common) + len(residuals[a] & residuals[b])) >= 85 * (
            len(common) + len(residuals[a] | residuals[b])
        )

    components = reference_components(range(len(texts)), is_match)
    rows = jaccard_components(
        documents(spark, enumerate_docs(texts)), ShingleJoinConfig(4, 0.85)
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == {
        n: min(components[n]) for n in components
    }
    assert sum(row.doc_id != row.component_id for row in rows) == 6


def test_near_misses_are_not_paired_with_every_member_of_a_large_component(
    spark, monkeypatch, no_broadcast
):
    # Two substitutions still match the template; three fall just below the threshold.
    rng, template = Random(1), random_words(1, 150)
    edits = (rng.sample(range(4, 146, 5), 1 + n % 3) for n in range(900))
    texts = [
        template,
        *(
            replace_words(template, *positions, tag=n)
            for n, positions in enumerate(edits)
        ),
    ]
    docs = enumerate_docs([*texts, texts[3][:-12], texts[6] + random_words(2, 25)])
    pairs_across_groups = linking._pairs_across_groups
    pair_counts = []

    def generate_and_count_pairs(*args):
        pair_counts.append((pairs_df := pairs_across_groups(*args)).count())
        return pairs_df

    monkeypatch.setattr(linking, "_pairs_across_groups", generate_and_count_pairs)
    rows = jaccard_components(
        documents(spark, docs), ShingleJoinConfig(4, 0.85)
    ).collect()
    shingle_sets = [reference_shingles(text, 4) for _, text in docs]

    def is_match(a, b):
        return 185 * len(shingle_sets[a] & shingle_sets[b]) >= 85 * (
            len(shingle_sets[a]) + len(shingle_sets[b])
        )

    components = reference_components(range(len(docs)), is_match)
    assert {row.doc_id: row.component_id for row in rows} == {
        n: min(components[n]) for n in components
    }
    assert pair_counts and sum(pair_counts) < len(docs)


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_candidate_size_upper_bound_is_tight(spark, percent):
    cases_df = spark.range(3_000).selectExpr(
        "id div 15 + 15 AS size", "id % 15 AS lacking"
    )
    max_size_col = ShingleJoinConfig(threshold=percent / 100).largest_partner(
        cases_df["size"], cases_df["lacking"]
    )
    for size, n_missing, max_size in cases_df.select("*", max_size_col).collect():
        intersection = size - n_missing
        union = max_size + n_missing
        assert percent * union <= 100 * intersection < percent * (union + 1)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    words = random_words(1, 200)
    duplicates = enumerate_docs([words, words, replace_words(words, 100)]) + [
        (None, " ".join(words))
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, duplicates[::-1] + EDGE_CASE_DOCS)
    )
    assert_same_rows(
        deduped_df, as_rows([duplicates[0], *dict.fromkeys(EDGE_CASE_DOCS)])
    )


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        ShingleJoinConfig(threshold=0)
