"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each module's ``_sql`` counterpart provides
the DuckDB SQL reference queries that the tests compare the jobs against.
"""
