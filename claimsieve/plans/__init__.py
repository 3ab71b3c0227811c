"""Batch jobs that read inputs and publish tables: loading, screening, corrections, dashboard."""
