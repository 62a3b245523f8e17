"""Data sources and sinks: tables, CSV directories, message topics and scratch storage."""
