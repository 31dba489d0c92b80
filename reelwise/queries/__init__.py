"""Predefined queries over the rating service's dataset. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Any data a query persists is written to a new directory under ``spark.checkpoint.dir``. If a query can be expressed in plain
SQL, the matching ``*_sql`` module contains the equivalent DuckDB statement, and the tests compare the two results.
"""
