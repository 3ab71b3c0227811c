"""Structured Streaming jobs for incoming claim files, claim messages and review verdicts.

Jobs never drop late messages, and they resume from checkpoints without data loss or duplicates.
"""
