"""Structured Streaming jobs: keyed running totals, quarantine, archive, metrics."""
