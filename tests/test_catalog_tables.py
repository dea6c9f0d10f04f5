"""Tests for stores registered in the catalog and for bucketed tables."""

from __future__ import annotations

import re

import pytest

from sealbook.ingest.load import backfill, ingest
from sealbook.ingest.store import LedgerStore
from sealbook.model import ATTESTATIONS, FIRST_SLOT, TABLES, SlotRange
from sealbook.sinks.folders import Folder
from sealbook.sources.blocks import read_blocks
from sealbook.summaries.hourly import SUMMARIES
from tests.support import made_up, plain_chain
from tests.support.compare import assert_same_rows, select_columns, read_table


def compute_expected_metrics(stage, ledger_rows):
    def build_metrics_row(name, rows, total=None):
        keys = {key for key, _ in rows}
        timestamps = [timestamp for _, timestamp in rows]
        counts = {
            "row_count": len(rows),
            "distinct_keys": len(keys),
            "summary_total": total or None,
        }
        return counts | {
            "stage": stage,
            "table_name": name,
            "latest_time": max(timestamps, default=None),
        }

    for table in TABLES:
        matching_rows = (row for row in ledger_rows if row["table_name"] == table.name)
        yield build_metrics_row(
            table.name, [(row[table.key], row["timestamp"]) for row in matching_rows]
        )
    for summary in SUMMARIES:
        matching_rows = [
            row
            for row in ledger_rows
            if row["instruction_type"] in summary.instruction_types
        ]
        groups = {
            (row[summary.key], row["timestamp"].replace(minute=0, second=0))
            for row in matching_rows
        }
        yield build_metrics_row(summary.name, groups, len(matching_rows))


def test_open_session_sees_all_commits_and_no_uncommitted_data(
    spark, tmp_path, monkeypatch, capsys
):
    def make_blocks_df(name, *blocks):
        return read_blocks(
            spark, made_up.write_tables(tmp_path / name, chain_blocks=list(blocks))
        )

    def assert_visible_blocks(*seconds):
        records, _ = plain_chain.decode(map(made_up.issue_block, seconds))
        assert_same_rows(
            reader_session.table("live.attestations_raw"),
            select_columns(records, ATTESTATIONS.columns),
        )
        hourly_totals = reader_session.sql(
            "SELECT total_issued FROM live.attestations_hourly_summary"
        ).collect()
        assert hourly_totals == [(1,)] * len(seconds)

    def simulate_crash(*_):
        raise OSError("made-up crash")

    store = LedgerStore(spark, str(tmp_path / "it's"), [ATTESTATIONS])
    reader_session = spark.newSession()
    store.register("live")
    assert_visible_blocks()
    ingest(
        store, make_blocks_df("two", made_up.issue_block(1), made_up.issue_block(9_000))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "rename", simulate_crash)
        ingest(store, make_blocks_df("half written", made_up.issue_block(2)))
    store.register("live")
    assert_visible_blocks(1, 9_000)
    backfill(store, make_blocks_df("emptied", made_up.make_block(1, [])), SlotRange())
    assert_visible_blocks(9_000)

    predicate = f"instruction_type = 'closeAttestation' AND slot > {FIRST_SLOT}"
    reader_session.sql(
        f"SELECT * FROM live.attestations_raw WHERE {predicate}"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search("PartitionFilters: .*closeAttestation", plan)
    assert f"GreaterThan(slot,{FIRST_SLOT})" in plan
    with pytest.raises(ValueError, match="holds other tables"):
        LedgerStore(spark, str(tmp_path / "other")).register("live")
