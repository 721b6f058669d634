"""Structured Streaming jobs: raw pageview ingest and incremental session rollups."""
