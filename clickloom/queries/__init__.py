"""Predefined jobs with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<name>.parquet`` per input table. Jobs that persist data write to a new
directory under ``spark.checkpoint.dir``. The ``*_SQL`` constants are equivalent DuckDB reference queries,
written for clarity rather than scale; the tests compare each job against its query.
"""
