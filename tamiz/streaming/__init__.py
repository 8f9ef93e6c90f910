"""Structured Streaming jobs that incrementally update tables as files, records and scores arrive."""
