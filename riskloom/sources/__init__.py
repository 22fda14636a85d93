"""Readers and writers: stored tables, daily drop folders, raw lines, sinks."""
