"""Incremental refresh of serving tables with Structured Streaming."""
