"""Predefined queries over a delivery warehouse.

Each takes a SparkSession and the directory containing the tables, and returns a DataFrame. Queries
that write output use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
equivalent DuckDB SQL to verify the results independently.
"""
