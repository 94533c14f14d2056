"""Incremental loads of landed insight pages with Structured Streaming."""
