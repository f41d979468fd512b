"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables defined in :mod:`jobforecast.sources.schemas` as
``<name>.parquet``, or as ``<name>.csv`` with a header. Queries that write data also take an
``output`` directory, which must not already exist unless the query resumes from it. It defaults
to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide unoptimized reference implementations in DuckDB SQL. The tests
compare their results with Spark's.
"""
