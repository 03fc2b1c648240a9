"""Structured Streaming versions of the results deduplication and the race-driver rollups."""

__all__ = []
