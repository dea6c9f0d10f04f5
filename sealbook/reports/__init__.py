"""The standard reports. They count ledger rows as stored, without deduplication."""
