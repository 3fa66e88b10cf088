"""Batch jobs that read the input tables, apply operators and models, and write results.

A job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries, used by the tests.
"""
