"""Helpers for reading and asserting on the contents of a ledger store."""

from __future__ import annotations

from sealbook.ingest.store import LedgerStore
from sealbook.model import FIRST_SLOT, TABLES
from sealbook.sources.ledger import open_ledger
from sealbook.summaries.hourly import SUMMARIES
from tests.support.compare import Row, assert_same_rows, select_columns, read_table


def read_ledger_rows(source_dir: str) -> list[Row]:
    """Read the rows of all five ledger tables, tagging each with its ``table_name``."""
    return [
        row | {"table_name": t.name}
        for t in TABLES
        for row in read_table(source_dir, t.name)
    ]


def read_cursor_slot(source_dir: str) -> int:
    rows = read_table(source_dir, "sync_cursor")
    return max(
        (r["slot"] for r in rows if r["pipe_id"] == "attestations"),
        default=FIRST_SLOT - 1,
    )


def assert_store_matches(store: LedgerStore, expected_rows: list[Row]) -> None:
    """Assert that the ledger tables hold exactly the expected rows and the summaries match them."""
    ledger = open_ledger(store.spark, store.root)
    for table in TABLES:
        table_rows = (row for row in expected_rows if row["table_name"] == table.name)
        assert_same_rows(ledger[table], select_columns(table_rows, table.columns))
    for summary in SUMMARIES:
        recomputed_df = summary.combine(summary.changes(ledger[summary.table]))
        assert_same_rows(store.summary(summary), recomputed_df)
