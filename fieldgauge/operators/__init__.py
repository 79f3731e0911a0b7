"""Profiling operators. Each takes DataFrames or CSV files and returns a DataFrame."""
