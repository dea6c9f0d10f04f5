"""Multi-step jobs: report bundles, and ingestion followed by all reports."""
