"""Readers of the raw feeds, the per-file catalog, and the table sinks."""
