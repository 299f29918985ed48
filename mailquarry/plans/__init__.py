"""Shared query patterns that keep operators balanced and fault-tolerant on large, skewed data."""
