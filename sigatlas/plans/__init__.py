"""End-to-end jobs that write, validate and publish tables."""
