"""Predefined queries over the tables in a data folder.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Configurable queries also take
``settings``. Queries that write tables or reports take an optional ``output`` folder, which
defaults to a new folder under ``spark.checkpoint.dir``. Where possible, a companion
``<module>_sql`` module provides the equivalent DuckDB SQL, and the tests compare the results.
"""
