"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns its main result. Jobs that also write
tables or models accept an ``output_dir``, which defaults to a new folder in the shared
checkpoint directory. Each ``*_sql`` module holds DuckDB reference queries for the corresponding job
module, which the tests use to verify job output.
"""
