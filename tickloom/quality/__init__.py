"""Data quality: declared checks, freshness, reconciliation and feed profiling."""
