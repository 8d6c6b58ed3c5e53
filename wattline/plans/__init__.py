"""Composite jobs: Silver, Gold, the end-to-end run and incremental upserts."""
