"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write layers, models or reports use a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules provide DuckDB reference SQL for the exact results, which the tests compare against.
"""
