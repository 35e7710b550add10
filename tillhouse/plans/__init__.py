"""Batch jobs, grouped by warehouse layer.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``warehouse_dir``; without it they write to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a module holds the equivalent DuckDB query, and the tests compare the two.
"""
