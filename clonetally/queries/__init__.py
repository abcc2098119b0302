"""Predefined queries over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files take an
``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. A constant named ``..._SQL``
is the DuckDB reference implementation of the query above it; the tests compare their results.
"""
