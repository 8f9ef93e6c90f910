"""Exceptions that callers may want to handle."""


class DataCheckError(ValueError):
    """Raised when data fails a quality check that a job needs to produce a valid result."""
