"""Predefined queries and jobs over a directory of Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Those that also write results accept an optional
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides
an independent DuckDB SQL reference implementation of the matching module, which the tests compare against.
"""
