"""Tests that incremental consumers match a full recomputation after ledger rows are deleted."""

from __future__ import annotations

import pytest
from sealbook.ingest.load import backfill, ingest
from sealbook.ingest.store import LedgerStore
from sealbook.model import ATTESTATIONS, EMIT_EVENT, EVENTS, SlotRange
from sealbook.sources.blocks import read_blocks
from sealbook.streaming.hours import FinalizedHours
from tests.support import made_up
from tests.support.compare import read_table
from tests.support.followers import compute_expected_rows


def test_retraction_updates_open_hour_but_is_recorded_separately_for_finalized_hour(
    spark, tmp_path
):
    def create_blocks_df(name, blocks):
        return read_blocks(
            spark, made_up.write_tables(tmp_path / name, chain_blocks=list(blocks))
        )

    store = LedgerStore(spark, str(tmp_path / "store"))
    hours = FinalizedHours(spark)
    ingest(
        store,
        create_blocks_df(
            "first", map(made_up.issue_block, (0, 1, 18_000, 18_001, 21_600))
        ),
    )
    empty_blocks = (made_up.make_block(second, []) for second in (1, 18_001, 21_600))
    backfill(store, create_blocks_df("emptied", empty_blocks), SlotRange())
    counts = hours.catch_up(store.root).select("status", "total_issued").collect()
    assert sorted(counts) == [("finalized", 2), ("open", 1), ("withdrawn", -1)]
    assert [row.attestation_pda for row in hours.withdrawn_issues().collect()] == ["A1"]
