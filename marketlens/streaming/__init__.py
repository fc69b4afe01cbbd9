"""Structured Streaming jobs: activity-log aggregations and the two ingest streams."""
