"""Data pipelines, with one package per domain.

Each package has modules of DataFrame transformations and a ``jobs`` module that runs them on a directory of
stored tables. Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take
``output`` and write to its subdirectories; it defaults to a new directory under ``spark.checkpoint.dir``.
"""
