"""Named queries over a directory of tables. Every function takes ``(spark, data_dir)``.

Queries that also write tables or reports put them in a new directory under the session's
``spark.checkpoint.dir``. Use :mod:`matchflow.jobs` to set output paths explicitly.

The ``sql`` directory contains simple DuckDB SQL reference implementations of the exact queries.
They serve as the specification, and the tests validate each query against them.
"""
