"""Tests for ``scoremill.plans``."""
