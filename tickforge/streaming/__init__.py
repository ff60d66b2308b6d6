"""Structured Streaming: bronze ingest, merge streams for silver and gold, payload alerts."""
