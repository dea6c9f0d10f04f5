"""Spark jobs for ingesting and analysing an on-chain attestation ledger."""

__version__ = "0.3.0"
