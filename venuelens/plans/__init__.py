"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that also write output use a new path in the shared scratch directory; the underlying jobs
and operators accept any path. Where the result can be expressed in SQL, the query is followed by
a ``*_SQL`` reference query in DuckDB's dialect, and the tests compare the two.
"""
