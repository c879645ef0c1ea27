"""Tests for ``scoremill.queries``."""
