"""Batch jobs that apply operators to stored tables.

Every job is a function ``job(spark, data_dir, ...)`` that returns its result as a DataFrame.
``data_dir`` holds the input tables. Jobs that write tables also take a ``warehouse_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
