"""Batch jobs: each reads the input tables, runs operators and returns its result.

Every job takes ``(spark, data_dir)``. Jobs that write output also take ``out_dir`` and overwrite
a subdirectory named after the job. If ``out_dir`` is omitted, they write to a new directory under
``spark.checkpoint.dir``.

Each module has a matching ``*_sql.py`` with DuckDB reference queries that the tests use to verify
exact results.
"""
