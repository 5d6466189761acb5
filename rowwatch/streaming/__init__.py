"""Structured Streaming counters over tables fed as streams."""
