"""Readers and writers: input tables, job outputs, exchange formats and remote services."""
