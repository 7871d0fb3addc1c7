"""Data sources and sinks: feeds, uploads, catalogs, Parquet, CSV and JDBC."""
