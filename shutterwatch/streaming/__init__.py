"""Structured Streaming jobs that incrementally process files from an input folder."""
