"""Approximate aggregations that use mergeable sketches to avoid shuffling every ID."""
