"""Predefined queries on a data directory; each takes ``(spark, data_dir)`` and returns a DataFrame.

Where a result can be defined exactly, a constant next to the function holds the equivalent DuckDB
SQL over the same tables. The tests use that SQL as a brute-force reference implementation.
Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""
