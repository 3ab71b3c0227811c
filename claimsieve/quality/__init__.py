"""Data-quality checks and audits of deliveries, the raw table and the stage tables."""
