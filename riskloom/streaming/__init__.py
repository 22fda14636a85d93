"""Incremental loading of drop files with Structured Streaming."""
