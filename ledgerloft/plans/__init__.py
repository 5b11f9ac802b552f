"""Predefined queries over a data folder; each takes `(spark, data_dir)` and returns a DataFrame.

A data folder holds one Parquet file or folder per table, named `<table>.parquet`. It is treated as
read-only: queries write any output to a new folder under `spark.checkpoint.dir`.

Each `x_sql` module provides DuckDB SQL reference implementations of the queries in `x`, for the tests.
"""
