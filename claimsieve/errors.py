"""Errors that stop a job before it publishes anything."""


class MissingInputError(FileNotFoundError):
    """Raised when a required folder or table is missing or empty."""


class DataQualityError(ValueError):
    """Raised when data fails a schema, key or control total check."""
