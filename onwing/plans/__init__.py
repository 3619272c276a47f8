"""Prebuilt jobs and queries.

A ``run_*`` function is a job: it takes input and output paths and settings, writes its results and
returns its main table. Every other public function is a query: it takes ``(spark, data_dir)``, where
``data_dir`` contains one ``NAME.parquet`` per table, and uses the default settings. A query that writes
output takes an optional ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain DuckDB SQL reference implementations that the tests compare the queries against.
"""
