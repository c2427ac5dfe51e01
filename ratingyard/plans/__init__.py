"""Batch jobs and reports.

Each job has a function that takes DataFrames or paths, and a ``(spark, data_dir)`` entry point that
runs it on a directory of the standard tables. A ``*_SQL`` constant holds the equivalent DuckDB
query; the tests compare the two results.
"""
