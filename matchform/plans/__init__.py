"""Job entry points. Each takes ``(spark, data_dir)``, reads ``data_dir/<table>.parquet`` and returns a DataFrame.

Jobs that also write tables or models take an ``output_dir``, which defaults to a temporary directory scoped to the
application. ``sql/`` contains plain SQL reference implementations of the deterministic jobs.
"""
