"""Whole jobs: refresh, ingest-and-refresh, publish, replay, ad hoc SQL."""
