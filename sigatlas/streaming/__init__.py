"""Structured Streaming jobs for incoming files, records and search requests."""
