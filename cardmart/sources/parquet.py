"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardmart import files
from cardmart.functions.sql import create_literal_df
from cardmart.schema import to_ddl


def read_or_empty(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return create_literal_df(spark, [], to_ddl(columns))
    return spark.read.schema(to_ddl(columns)).parquet(path)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` to ``folder/name``, overwriting any existing table, and read the result back."""
    path = f"{folder}/{name}"
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
