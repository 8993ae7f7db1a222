"""Structured Streaming jobs: the record feed and the incremental ingest of raw files."""
