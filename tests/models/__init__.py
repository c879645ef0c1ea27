"""Tests for ``scoremill.models``."""
