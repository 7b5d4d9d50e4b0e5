"""Credit risk jobs that apply the generic operators to loan applications and credit history.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module
is a DuckDB SQL reference implementation of the matching module, which the tests compare against.
"""
