"""Readers for blocks, landed JSON lines, cursors and the ledger, all with explicit schemas."""
