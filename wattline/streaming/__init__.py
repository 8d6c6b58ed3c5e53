"""Structured Streaming jobs: continuous Bronze ingest, landing parse, keyed upserts and live monitors."""
