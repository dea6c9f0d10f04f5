"""Block ingestion into the five ledger tables: decoding, loading, resuming and backfilling."""
