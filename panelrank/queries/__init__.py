"""Predefined jobs for a market data directory. Each is a function of ``(spark, data_dir)``.

Jobs that write output also take an ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB
queries, which the tests use as a reference.
"""
