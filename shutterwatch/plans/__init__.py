"""Batch jobs: functions that take ``(spark, data_dir)`` and return their result as a DataFrame.

Jobs that persist tables, models or reports take ``out_dir``; see :class:`shutterwatch.sources.store.Store`.
Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
