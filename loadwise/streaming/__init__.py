"""Structured Streaming jobs: a continuously maintained steps mart and streaming page ingest."""
