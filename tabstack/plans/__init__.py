"""Predefined queries and jobs over a directory of passenger tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
