"""Built-in queries that take ``(spark, data_dir)`` and read a directory of archive tables.

Queries that can be expressed in SQL have an independent DuckDB reference implementation in a
matching ``*_SQL`` constant. The tests compare the two results.
"""
