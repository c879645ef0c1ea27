"""Tests for ``scoremill.functions``."""
