"""Runnable jobs: each takes a Spark session and the folder of raw tables.

Every job reads the tables it needs from ``source_dir`` (one Parquet table per
name), runs on Spark, stores what its model stores under a fresh run folder in
the session's shared folder (``spark.checkpoint.dir``), and returns the result
as a DataFrame.
"""
