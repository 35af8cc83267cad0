"""Predefined jobs that run on a folder of tables.

Every job is a function of (spark, data_dir) that returns a DataFrame. Jobs that also write tables,
models or files take an `out_dir`, which defaults to a new folder under `spark.checkpoint.dir`.
Each `<module>_sql.py` holds DuckDB reference queries used to test the jobs in `<module>.py` that have exact results.
"""
