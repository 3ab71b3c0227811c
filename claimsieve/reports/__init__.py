"""Reports on a completed screening run.

Reports take claim and provider DataFrames, either from ``Screening`` or from a published run.
"""
