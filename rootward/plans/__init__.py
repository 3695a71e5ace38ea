"""Predefined reports over a directory of Parquet tables.

Each report is a function of ``(spark, data_dir)`` that composes the library's operators and jobs; any other
arguments have defaults. A report that writes tables uses its own new namespace, so reports are
isolated and can run in any order. To traverse a hierarchy once and query it many times, reuse a
``Warehouse`` and call the operators on its tables.

Each module has a ``<module>_sql`` counterpart with reference queries for DuckDB. The tests compare their results.
"""
