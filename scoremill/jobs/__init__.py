"""Batch jobs. Each reads and writes the tables of one namespace and is safe to rerun."""
