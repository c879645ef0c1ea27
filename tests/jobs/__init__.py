"""Tests for ``scoremill.jobs``."""
