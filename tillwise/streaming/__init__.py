"""Structured Streaming jobs over till export files: raw ingest and live aggregates."""
