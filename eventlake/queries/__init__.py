"""Predefined queries that run the library's jobs on a ``Dataset`` directory.

Each query is a function ``(spark, data_dir) -> DataFrame`` that runs a job with fixed parameters.
Any output is written to a new path under ``spark.checkpoint.dir``. For queries expressible in SQL,
``sql/<name>.sql`` holds the DuckDB equivalent, and the tests compare the two results.
"""
