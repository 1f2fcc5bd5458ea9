"""Structured Streaming jobs: page ingestion and continuously maintained rollups."""
