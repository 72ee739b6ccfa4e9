"""Structured Streaming ingest and silver maintenance."""
