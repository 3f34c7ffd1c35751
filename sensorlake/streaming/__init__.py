"""Structured Streaming jobs: incremental ingest of newly listed recordings and
event-camera windows computed as events arrive."""
