"""Readers for raw market files and stored tables, and the table sinks."""
