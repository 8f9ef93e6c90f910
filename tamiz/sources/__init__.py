"""Readers and writers. Output from previous runs is never overwritten or deleted."""
