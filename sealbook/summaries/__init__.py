"""Small materialized aggregates that support incremental updates."""
