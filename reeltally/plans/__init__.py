"""Predefined plans over a directory of tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. It treats ``data_dir``
as read-only; any job output goes to a new directory under ``spark.checkpoint.dir``.

Each group of plans has a matching ``*_sql`` module of equivalent DuckDB queries, which the tests
use to verify the plans' results.
"""
