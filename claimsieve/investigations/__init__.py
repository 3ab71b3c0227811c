"""Investigative analyses beyond the five screening rules: overlaps, upcoding, billing patterns."""
