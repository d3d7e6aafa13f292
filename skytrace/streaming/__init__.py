"""Structured Streaming jobs: ingest, live view, producer and status."""
