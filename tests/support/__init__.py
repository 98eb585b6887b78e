"""Test data builders and simple, unoptimized reference implementations to compare results against."""
