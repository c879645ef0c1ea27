"""Tests for ``scoremill.streaming``."""
