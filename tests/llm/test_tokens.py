"""Test token encoding, sequence packing and token storage against the reference tokenizer."""

from __future__ import annotations

import os
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sealbook.llm.packing import (
    assemble_sequences,
    pack_documents,
    place_by_sum_of_squares,
)
from sealbook.llm.token_store import TokenStore
from sealbook.llm.tokens import DEFAULT_VOCABULARY, ID_TYPE, CachingEncoder
from sealbook.llm.wavelet import WaveletMatrix
from tests.llm.corpora import EDGE_CASE_DOCS, documents, enumerate_docs, random_words
from tests.support.compare import group_rows, collect_rows

FRAGMENTS = [" ", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "'s", "'", ".", ","]
FRAGMENTS += [
    "word",
    "The",
    "é",
    "ß",
    "🌿",
    "中",
    "12",
    "...",
    "<",
    "<|endoftext|>",
    "\x00",
]


def read_tokenizer_json(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@cache
def plain(name=DEFAULT_VOCABULARY):
    return Tokenizer.from_str(read_tokenizer_json(name))


@cache
def forgetful(name):
    return CachingEncoder(read_tokenizer_json(name), remembered_bytes=2_000)


def reference_token_ids(text, end_id, name=DEFAULT_VOCABULARY):
    return [*plain(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpacked(row):
    return np.frombuffer(row["ids"], ID_TYPE).tolist()


@pytest.fixture(scope="module")
def docs():
    rng = Random(1)
    texts = [random_words(n, int(rng.lognormvariate(2.5, 0.9))) for n in range(600)]
    rows = enumerate_docs([*texts, random_words(0, 20_000)]) + EDGE_CASE_DOCS
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None, max_examples=200)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    ids, sizes = forgetful(name).encode(pa.array(texts), 2)
    actual = [part.tolist() for part in np.split(ids, sizes.cumsum()[:-1])]
    assert actual == [reference_token_ids(text, 2, name) for text in texts]


@given(st.lists(st.integers(1, 12), max_size=60))
@settings(deadline=None, database=None)
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(fill_levels):
        return sum(
            n * n for level, n in Counter(fill_levels.values()).items() if level < 12
        )

    fill_levels = Counter()
    placements = place_by_sum_of_squares(np.array(lengths, int), 12)
    for length, sequence, offset in zip(lengths, *placements, strict=True):
        candidates = [n for n in [*fill_levels, "new"] if fill_levels[n] + length <= 12]
        min_cost = min(
            sum_of_squares(fill_levels + Counter({n: length})) for n in candidates
        )
        assert offset == fill_levels[sequence] <= 12 - length
        fill_levels[sequence] += length
        assert sum_of_squares(fill_levels) == min_cost


def test_packed_sequences_contain_each_token_once_with_little_padding(spark, docs):
    def pack(df):
        return pack_documents(df, end_id=1, capacity=128, group_bytes=100_000)

    chunks = collect_rows(pack(documents(spark, docs)))
    sequences_df = assemble_sequences(
        pack(documents(spark, docs[::-1])), pad_id=7, capacity=128
    )
    sequences = {row["sequence_id"]: row for row in collect_rows(sequences_df)}

    tokenized_docs = [(doc_id, reference_token_ids(text, 1)) for doc_id, text in docs]
    expected = Counter(
        (doc_id, len(ids), start, *ids[start : start + 128])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 128)
    )
    actual = Counter(
        (c["doc_id"], c["doc_tokens"], c["start"], *unpacked(c)) for c in chunks
    )
    assert actual == expected
    for key, parts in group_rows(
        sorted(chunks, key=lambda chunk: chunk["offset"]), "sequence_id"
    ):
        sequence = sequences[key["sequence_id"]]
        *offsets, length = accumulate((part["length"] for part in parts), initial=0)
        assert offsets == sequence["offsets"] == [part["offset"] for part in parts]
        assert unpacked(sequence) == sum(map(unpacked, parts), []) + [7] * (
            128 - length
        )
    assert sum(len(ids) for _, ids in tokenized_docs) > 0.98 * 128 * len(sequences)


def test_packing_distributes_duplicate_rows_across_tasks(spark, no_broadcast):
    docs = (
        [(None, None)] * 5_000
        + [(7, "again")] * 500
        + [(8, "twice")] * 2
        + [(9, "once")]
    )
    df = documents(spark, docs)
    chunks = collect_rows(
        pack_documents(df, end_id=1, capacity=2048, group_bytes=8_000)
    )

    actual = Counter((chunk["doc_id"], *unpacked(chunk)) for chunk in chunks)
    assert actual == Counter(
        (doc_id, *reference_token_ids(text, 1)) for doc_id, text in docs
    )
    assert len({(chunk["sequence_id"], chunk["offset"]) for chunk in chunks}) == len(
        docs
    )
    # Each packing group should hold about 125 of these rows, which all fit in one sequence.
    assert max(Counter(chunk["sequence_id"] for chunk in chunks).values()) < 250


@given(
    st.integers(1, 17),
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 3_000]),
    st.integers(0),
)
@settings(deadline=None, database=None)
def test_wavelet_matrix_queries_match_numpy_array(width, length, seed):
    rng = np.random.default_rng(seed)
    alphabet = rng.integers(0, 1 << width, 6)
    ids = rng.choice(alphabet[:5], length)
    matrix = WaveletMatrix.of(ids, width)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*alphabet.tolist(), -1, 1 << width]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert matrix.count(token, length // 3) == (ids[length // 3 :] == token).sum()


def test_token_store_round_trips_in_order_and_supports_search(spark, docs, tmp_path):
    TokenStore(spark, str(tmp_path)).write(
        documents(spark, docs), end_id=2, shard_tokens=4_000
    )
    store = TokenStore(spark, str(tmp_path))
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 8

    stored = sorted(collect_rows(store.documents()), key=lambda row: row["start"])
    expected = Counter((doc_id, *reference_token_ids(text, 2)) for doc_id, text in docs)
    assert Counter((row["doc_id"], *unpacked(row)) for row in stored) == expected
    sort_keys = [(row["doc_id"] is not None, row["doc_id"] or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)
    starts = accumulate((row["n_tokens"] for row in stored[:-1]), initial=0)
    assert [row["start"] for row in stored] == list(starts)

    token_rows = [
        (r["start"] + n, r["doc_id"], n, t)
        for r in stored
        for n, t in enumerate(unpacked(r))
    ]
    assert (
        sorted(map(tuple, store.tokens_between(3_000, 9_000).collect()))
        == token_rows[3_000:9_000]
    )
    ids = [token for *_, token in token_rows]
    phrase = reference_token_ids(" w12", 2)[:2]
    counts = {token: ids.count(token) for token in (2, *phrase, 10**6)}
    assert dict(store.count(list(counts)).collect()) == counts
    matches = [token_rows[n][:3] for n in range(len(ids)) if ids[n : n + 2] == phrase]
    assert matches and sorted(map(tuple, store.find(phrase).collect())) == matches
    assert store.find([2, 2]).isEmpty()
