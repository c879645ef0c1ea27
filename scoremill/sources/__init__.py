"""Readers and writers for Parquet extracts, CSV landing folders and tables with atomic commits."""
