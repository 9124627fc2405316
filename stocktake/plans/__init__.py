"""Whole jobs over a folder of capture tables.

Each ``run_*`` function takes a session and the folder holding the Parquet
tables (``<tables_dir>/<name>.parquet``) and returns the job's result as a
DataFrame. Jobs that persist results take an output folder; when it is not
given they use a fresh folder under the session's ``spark.checkpoint.dir``.
"""
