"""Named jobs: each loads its input tables from a folder and applies operators.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
file per input table (``log_posts.parquet``, ``change_log.parquet``, ...).
"""
