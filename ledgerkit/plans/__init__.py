"""The jobs and business questions of each workload.

Each workload module exposes pure DataFrame functions plus ``run_*`` entry
points that take ``(spark, tables_dir)`` and read the stored tables
``<tables_dir>/<name>.parquet`` themselves.
"""
