"""Structured Streaming versions of the downtime and alert counters."""
