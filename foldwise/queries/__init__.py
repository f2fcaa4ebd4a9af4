"""Predefined jobs on the sky-object tables.

Each job takes a Spark session and the input table directory (see :class:`foldwise.sources.tables.Tables`) and
returns a DataFrame. Jobs that write files also take an ``output`` directory, by default a new one under
``spark.checkpoint.dir``. The companion ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests.
"""
