"""Adoption metrics, claim analysis, graph analytics, approximate statistics and ML models."""
