"""Predefined jobs over a dataset directory; :mod:`edgeloom.plans.dataset` describes its tables.

A job takes a session and the directory and returns its result as a DataFrame. A job that writes files also
takes ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
holds DuckDB reference queries for the corresponding job module, and the tests compare their results.
"""
