"""Tests for ``scoremill.sources``."""
