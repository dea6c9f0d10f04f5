"""Tests for ingestion with crashes, duplicates, late-arriving blocks and backfills."""

from __future__ import annotations

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sealbook.audits.rewrites import compact_ledger, find_differing_tables
from sealbook.ingest.load import backfill, consolidate, import_ledger, ingest, resume
from sealbook.ingest.store import QUARANTINE, LedgerStore
from sealbook.model import ATTESTATIONS, EVENTS, FIRST_SLOT, TABLES, SlotRange
from sealbook.operators.pruning import buckets_around
from sealbook.reports.activity import closure_patterns
from sealbook.sinks.batches import BatchedTables
from sealbook.sinks.folders import Folder
from sealbook.sources.blocks import read_blocks
from sealbook.sources.ledger import Ledger, open_ledger
from tests.support import made_up, plain_chain
from tests.support.compare import read_table, collect_rows
from tests.support.stores import assert_store_matches, read_ledger_rows


@pytest.fixture
def store(spark, tmp_path):
    return LedgerStore(spark, str(tmp_path / "store"))


@pytest.fixture
def frame_of(spark, tmp_path_factory):
    def create_blocks_df(blocks):
        folder = made_up.write_tables(
            tmp_path_factory.mktemp("blocks"), chain_blocks=blocks
        )
        return read_blocks(spark, folder)

    return create_blocks_df


def assert_files_are_sorted(folder):
    for table in TABLES:
        files = list(Path(folder).glob(f"**/{table.name}*/**/part-*.parquet"))
        assert files
        for file in files:
            sort_keys = [
                (row["slot"], row[table.key]) for row in pq.read_table(file).to_pylist()
            ]
            assert sort_keys == sorted(sort_keys)


def test_late_and_duplicate_blocks_are_stored_once(store, frame_of):
    late_block, first_block, second_block = map(
        made_up.issue_block, (5, 4_000, 900_000)
    )
    empty_block = made_up.make_block(950_000, None)
    assert ingest(store, frame_of([second_block, first_block, first_block])) == 2
    snapshot = open_ledger(store.spark, store.root)
    assert ingest(store, frame_of([late_block, second_block])) == 1
    assert store.cursor() == second_block["slot"]
    assert ingest(store, frame_of([empty_block])) == 1
    assert store.cursor() == empty_block["slot"]
    assert snapshot.attestations.count() == 2

    consolidate(store)
    assert ingest(store, frame_of([late_block, empty_block])) == 0
    assert store.cursor() == empty_block["slot"]
    assert_store_matches(
        store, plain_chain.decode([late_block, first_block, second_block])[0]
    )


def test_ingest_stops_at_end_of_slot_range(store, frame_of):
    blocks_df = frame_of([made_up.issue_block(second) for second in range(4)])
    ingest(store, blocks_df, SlotRange(FIRST_SLOT + 1, FIRST_SLOT + 2))
    assert sorted(row["record_key"] for row in collect_rows(store.records())) == [
        "A1",
        "A2",
    ]
    assert store.cursor() == FIRST_SLOT + 2


def test_ingest_resolves_all_signatures_in_large_block(store, frame_of):
    indexes = range(0, 60_000, 2)
    instructions = [
        made_up.make_instruction(b"\xe4", [0], [], transaction_index=index)
        for index in indexes
    ]
    transactions = [
        {"transaction_index": n, "signatures": [str(n)]} for n in reversed(indexes)
    ]
    ingest(
        store,
        frame_of([made_up.make_block(1, instructions, transactions=transactions)] * 2),
    )
    matched_df = store.records().filter("transaction_hash = string(transaction_index)")
    assert matched_df.count() == len(instructions)


def test_ingest_deduplicates_block_with_many_copies(store, frame_of):
    blocks = [
        made_up.issue_block(1),
        *[made_up.issue_block(2)] * 500,
        made_up.issue_block(1),
    ]
    assert ingest(store, frame_of(blocks)) == 2
    assert_store_matches(store, plain_chain.decode(blocks)[0])


def test_backfill_rejects_subset_of_stored_tables(spark, store, frame_of):
    ingest(store, blocks_df := frame_of([made_up.issue_block(1)]))
    with pytest.raises(ValueError, match="must include its tables"):
        backfill(LedgerStore(spark, store.root, TABLES[:1]), blocks_df, SlotRange())


def test_crash_before_commit_persists_no_records_or_cursors(
    store, frame_of, monkeypatch
):
    blocks = [made_up.issue_block(1)]
    store.create()

    def simulate_crash(*_):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "rename", simulate_crash)
        ingest(store, frame_of(blocks))
    assert store.records().isEmpty() and store.cursors().isEmpty()
    ingest(store, frame_of(blocks))
    assert_store_matches(store, plain_chain.decode(blocks)[0])


def test_repeated_and_adjacent_backfills_match_single_backfill(spark, store, tangled):
    import_ledger(store, open_ledger(spark, tangled))
    split_slot = FIRST_SLOT + 1_801
    last_slot = FIRST_SLOT + made_up.DAY
    for slot_range in (
        SlotRange(split_slot + 1, last_slot),
        *[SlotRange(FIRST_SLOT, split_slot)] * 2,
    ):
        backfill(store, read_blocks(spark, tangled), slot_range)
    blocks = [
        b
        for b in read_table(tangled, "chain_blocks")
        if FIRST_SLOT <= b["slot"] <= last_slot
    ]
    unchanged_rows = [
        row
        for row in read_ledger_rows(tangled)
        if all(row["slot"] != b["slot"] for b in blocks)
    ]
    assert_store_matches(store, unchanged_rows + plain_chain.decode(blocks)[0])
    assert store.cursors().isEmpty()
    assert_files_are_sorted(store.root)


@pytest.mark.parametrize(
    ("most", "neighbours"), [(9, []), (2, [5])], ids=["slots", "buckets"]
)
def test_backfill_does_not_rewrite_rows_between_replaced_buckets(
    store, frame_of, monkeypatch, most, neighbours
):
    monkeypatch.setattr(
        "sealbook.ingest.store.buckets_around", partial(buckets_around, most=most)
    )
    blocks = {
        second: made_up.issue_block(second)
        for second in (4, 5, 6, 900, 50_000, 900_000)
    }
    ingest(store, frame_of(list(blocks.values())))
    replacements = {
        second: blocks[second] | {"transactions": []} for second in (4, 6, 900_000)
    }
    backfill(store, frame_of(list(replacements.values())), SlotRange())

    tables = BatchedTables(store.spark, store.root)
    written_rows = tables.read(ATTESTATIONS.name, tables.history()[-1:]).collect()
    assert sorted(row.slot - FIRST_SLOT for row in written_rows) == sorted(
        [*replacements, *neighbours]
    )
    assert_store_matches(store, plain_chain.decode((blocks | replacements).values())[0])


def test_resume_rolls_each_table_back_to_its_own_cursor(spark, store, frame_of):
    def make_mixed_block(second):
        payloads = [made_up.encode_issue_data(), b"\xe4", b"\x06"]
        return made_up.make_block(
            second,
            [
                made_up.make_instruction(data, [n], [])
                for n, data in enumerate(payloads)
            ],
        )

    def read_slot_offsets(table_name):
        return sorted(row.slot - FIRST_SLOT for row in store.read(table_name).collect())

    # A backfill commits no cursor. The sink then does, but only for its table and up to slot 2.
    backfill(store, frame_of([make_mixed_block(1), make_mixed_block(3)]), SlotRange())
    ingest(
        LedgerStore(spark, store.root, [ATTESTATIONS]),
        frame_of([make_mixed_block(2)]),
        pipe_id="sink",
    )
    resume(store, frame_of([]))
    assert [*map(read_slot_offsets, (ATTESTATIONS.name, QUARANTINE, EVENTS.name))] == [
        [1, 2],
        [1, 2],
        [],
    ]

    resume(store, frame_of([*map(make_mixed_block, (1, 2, 3))]))
    assert [*map(read_slot_offsets, (ATTESTATIONS.name, QUARANTINE, EVENTS.name))] == [
        [1, 2, 3]
    ] * 3


def test_closure_report_prunes_issue_partitions(spark, tangled, tmp_path, capsys):
    import_ledger(
        LedgerStore(spark, str(tmp_path), [ATTESTATIONS]), open_ledger(spark, tangled)
    )
    issue_files = list(
        tmp_path.glob("*/attestations_raw/instruction_type=create*/*.parquet")
    )
    for file in issue_files:
        file.write_text("made-up damage")
    (report_df := closure_patterns(spark, str(tmp_path))).explain("formatted")
    assert re.search(r"PartitionFilters: \[instruction_type", capsys.readouterr().out)
    assert (
        issue_files
        and report_df.collect() == closure_patterns(spark, tangled).collect()
    )


def test_import_ledger_rejects_non_empty_store(spark, store, frame_of, tangled):
    ingest(store, frame_of([made_up.issue_block(1)]))
    with pytest.raises(ValueError, match="already holds"):
        import_ledger(store, open_ledger(spark, tangled))


def test_compaction_is_idempotent(spark, tangled, tmp_path):
    first_run = collect_rows(compact_ledger(spark, tangled, str(tmp_path)))
    second_run = {
        row["table_name"]: row
        for row in collect_rows(compact_ledger(spark, str(tmp_path)))
    }
    for row in first_run:
        assert second_run[row["table_name"]]["max_copies"] == 1
        assert (
            second_run[row["table_name"]]["rows_before"]
            == row["rows_after"]
            < row["rows_before"]
        )
    assert_files_are_sorted(tmp_path)
    for table in TABLES:
        assert list(read_table(str(tmp_path), table.name)[0]) == table.columns


def test_table_comparison_detects_dropped_duplicate_rows(spark, tangled):
    ledger = open_ledger(spark, tangled)
    tables = {table: ledger[table] for table in TABLES}
    deduplicated_ledger = Ledger.of(
        tables | {ATTESTATIONS: ledger.attestations.distinct()}
    )
    assert find_differing_tables(ledger, deduplicated_ledger) == [ATTESTATIONS.name]
