"""Batch jobs, grouped by subject area.

Each module has two layers: DataFrame transformations, and entry points that take a SparkSession
and the input table directory. Entry points that write files also take an output directory, which
defaults to scratch space. The `sql` directories contain equivalent DuckDB SQL queries, which the
tests use as reference implementations.
"""
