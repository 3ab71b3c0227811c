"""Models trained on claims and review verdicts."""
