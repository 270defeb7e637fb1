"""Structured Streaming jobs over landed payloads."""
