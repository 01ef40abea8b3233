"""Batch keyword search over an inverted index."""
