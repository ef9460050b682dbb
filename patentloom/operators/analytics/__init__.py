"""Counts, rankings and trends over the patent tables."""
