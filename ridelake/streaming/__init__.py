"""Structured Streaming jobs: ingest, standing aggregates, deduplication."""
