"""Structured Streaming ingest of landed batch files."""
