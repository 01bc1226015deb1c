"""Predefined queries over a directory of Parquet input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame; any other arguments are optional. Queries that
also write output accept an ``output_dir``, which defaults to the session's scratch directory. Queries that only
need curated tables also accept a build's output directory, in which case they read its published tables.

Constants ending in ``_SQL`` are straightforward reference implementations of the queries in DuckDB SQL.
The tests check that both return the same results.
"""
