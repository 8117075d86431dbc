"""Structured Streaming jobs: incremental CSV ingestion and streaming fraud signals."""
