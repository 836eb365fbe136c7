"""Structured Streaming jobs: curated ticket ingest and live dashboard aggregates."""
