"""Predefined jobs and reports over a directory of archived tables.

Each is a function of `(spark, data_dir)` that returns a DataFrame. Jobs that write tables also
take a `root`: reuse it to resume the job, or omit it to keep the tables only for the duration of
the session. A constant named `<JOB>_SQL` holds the equivalent DuckDB query, used as an
independent check.
"""
