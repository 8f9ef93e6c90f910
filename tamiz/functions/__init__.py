"""Spark SQL expression builders; each takes and returns SQL strings."""
