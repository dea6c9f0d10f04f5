"""Ledger audits and maintenance: completeness, rule violations, compaction and export."""
