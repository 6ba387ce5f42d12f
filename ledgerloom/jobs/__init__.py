"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the raw tables it needs from ``data_dir`` (``<name>.parquet``),
runs the models and operators of the library, and returns the result as a
DataFrame.  Jobs that write tables write into a fresh run folder inside the
cluster's shared ``spark.checkpoint.dir``.
"""
