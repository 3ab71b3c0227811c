"""Approximate percentiles and distinct counts from compact, mergeable sketches."""
