"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The directory contains the feed
``transacciones``, the uploads ``archivos_csv``, the seven ``dim_`` catalogs and ``sinonimos``. Queries
that run a job write to a new directory under ``spark.checkpoint.dir`` and return the job's output.
"""
