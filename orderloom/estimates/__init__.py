"""Approximate aggregations using mergeable sketches, to avoid shuffling every distinct value."""
