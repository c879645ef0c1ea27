"""Tests for ``scoremill.operators``."""
