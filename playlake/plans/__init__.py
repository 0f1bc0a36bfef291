"""Batch jobs and reports, with one package per domain.

In each package, the modules transform DataFrames, `queries` binds them to a directory of input tables, and `sql/`
holds independent DuckDB reference queries for the tests.
"""
