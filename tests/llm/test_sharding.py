"""Test that shards are balanced, duplicates are co-located, and rebalancing moves little data."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import pytest
from xxhash import xxh64_intdigest

from sealbook.llm.sharding import SlotMapStore, shard_manifest, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    as_rows,
    documents,
    enumerate_docs,
    random_words,
)
from tests.support.compare import assert_same_rows, group_rows, collect_rows

DOCS = enumerate_docs(random_words(n % 1_500, 1 + n % 1_500 % 30) for n in range(2_000))


@pytest.fixture
def directory(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def imbalance(manifest):
    shard_sizes = [
        sum(row["size"] for row in rows) for _, rows in group_rows(manifest, "shard")
    ]
    return (max(shard_sizes) - min(shard_sizes)) * len(shard_sizes) / sum(shard_sizes)


def test_shards_are_balanced_despite_hot_key(spark, directory):
    docs = [
        *DOCS,
        *((10_000 + n, "the same " * 9) for n in range(1_000)),
        *EDGE_CASE_DOCS,
    ]
    df = documents(spark, docs)
    manifest = collect_rows(shard_manifest(df, directory.create(df, shards=8)))

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = Counter((doc_id, len(text) + 8, crc32(text)) for doc_id, text in encoded)
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in manifest)
        == expected
    )
    assert {row["shard"] for row in manifest} == set(range(8)) and imbalance(
        manifest
    ) < 0.01
    for _, rows in group_rows(manifest, "shard"):
        assert sorted(row["position"] for row in rows) == list(range(len(rows)))
    text_groups = group_rows(manifest, "text_crc32")
    assert [
        len(rows) for _, rows in text_groups if len(group_rows(rows, "shard")) > 1
    ] == [1_000]


def test_short_duplicates_are_colocated_according_to_stored_slot_map(spark, directory):
    docs = [*DOCS, *((10_000 + n, "same") for n in range(1_000))]
    df = documents(spark, docs)
    manifest = collect_rows(shard_manifest(df, directory.create(df, shards=8)))

    slots = {
        doc_id: xxh64_intdigest(text.encode(), 42) % 4_096 for doc_id, text in docs
    }
    shard_by_slot = directory.load().shard_of
    assert {row["doc_id"]: row["shard"] for row in manifest} == {
        doc_id: shard_by_slot[slot] for doc_id, slot in slots.items()
    }
    assert imbalance(manifest) < 0.01
    for _, rows in group_rows(manifest, "shard"):
        sorted_by_slot = sorted((slots[row["doc_id"]], row["position"]) for row in rows)
        assert [position for _, position in sorted_by_slot] == list(range(len(rows)))


def test_rebalance_updates_slot_map_incrementally_and_retains_all_versions(
    spark, directory
):
    df = documents(spark, DOCS)
    initial_map = directory.create(df, shards=7)
    assert directory.rebalance(df).moved_since(initial_map) == []

    expanded_map = directory.rebalance(df, shards=8)
    manifest = collect_rows(shard_manifest(df, expanded_map))
    moved_slots = set(expanded_map.moved_since(initial_map))
    moved_bytes = sum(
        row["size"] for row in manifest if row["virtual_slot"] in moved_slots
    )
    assert imbalance(manifest) <= 0.011
    assert moved_bytes < 1.1 / 8 * sum(row["size"] for row in manifest)

    assert set(directory.rebalance(df, shards=3).shard_of) == {0, 1, 2}
    assert directory.versions() == [1, 2, 3, 4] and directory.load(3) == expanded_map
    with pytest.raises(FileExistsError):
        directory.create(df, shards=7)


def test_write_shards_preserves_all_rows_and_columns(spark, directory, tmp_path):
    docs = [(1, "very long " * 100_000), *EDGE_CASE_DOCS]
    df = documents(spark, docs)
    write_shards(
        df, slot_map := directory.create(df, 2, slots=8), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.filter(written_df.shard != slot_map.shard()).isEmpty()
    assert_same_rows(written_df.drop("shard", "virtual_slot"), as_rows(docs))


def test_empty_input_distributes_slots_evenly(spark, directory):
    slot_map = directory.create(empty_df := documents(spark, []), shards=4)
    assert set(Counter(slot_map.shard_of).values()) == {1_024}
    assert shard_manifest(empty_df, slot_map).isEmpty()
