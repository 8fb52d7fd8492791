"""End-to-end jobs and named queries.

A job takes its inputs and an output directory, and writes tables to subdirectories of it. A named query takes
``(spark, data_dir)``, where ``data_dir`` contains the tables described in the README, and returns a
DataFrame. When a named query runs a job, the job writes to a new directory under
``spark.checkpoint.dir``.

Each ``*_sql`` module provides reference DuckDB SQL for the corresponding module's queries, used by the tests.
"""
