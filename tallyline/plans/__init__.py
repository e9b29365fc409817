"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write also take ``out``, the output
directory for tables, topics and checkpoints. It defaults to a new path under the cluster's shared directory.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries, used by the tests.
"""
