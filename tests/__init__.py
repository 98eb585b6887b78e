"""Test suite for lotwise."""
