"""Data sources and sinks: feed files, table stores and scratch storage."""
