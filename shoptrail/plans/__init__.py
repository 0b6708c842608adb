"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it a
temporary output directory and return its output. Where a result can be expressed in SQL, a ``*_SQL``
constant next to the query provides a DuckDB reference implementation, written for clarity rather
than scale. The tests validate the query against it.
"""
