"""Readers and writers for the source feed formats."""
