"""Tests for ``scoremill``."""
