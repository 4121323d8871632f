"""Structured Streaming versions of ingest, version resolution, trace assembly,
hourly statistics and rate limiting."""
