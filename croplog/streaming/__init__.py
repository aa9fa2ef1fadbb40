"""Structured Streaming jobs: validated ingest, continuously maintained reports and streamed change commands."""
