"""Readers and writers for Parquet tables, JSON arrays and shared staging storage."""
