"""Continuous ingest of change streams with Structured Streaming."""
