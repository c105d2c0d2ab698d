"""Predefined jobs and reports over a directory of the loyalty programme's Parquet extracts.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Any tables it writes go to a new
directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, the function is
followed by a ``*_SQL`` constant with the equivalent DuckDB query; the tests compare the two.
"""
