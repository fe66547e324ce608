"""Predefined jobs that run on a data directory.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also
take an ``output_dir``, which defaults to a new directory under the session's shared directory.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, which the tests run.
"""
