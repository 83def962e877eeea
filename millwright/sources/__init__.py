"""Data sources and sinks: the raw folder, stored tables and scratch storage."""
