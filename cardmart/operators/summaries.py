"""Helpers for working with aggregated DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number, xxhash64


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant join to a DataFrame that was aggregated by the join key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. Without the
    rebalance it would reuse the aggregate's partitioning, sending all rows of a hot key to one task.
    """
    join_keys = [on] if isinstance(on, str) else on
    rebalanced_df = (
        summary_df.withColumn("_hash", xxhash64(*join_keys))
        .hint("rebalance", "_hash")
        .drop("_hash")
    )
    return df.join(rebalanced_df, join_keys, how)


def top_k(df: DataFrame, k: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the top ``k`` rows by ``measure`` with their ``rank``. The limit is applied before the window."""
    order_by = [desc(measure), *tie_breakers]
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def with_grand_total(df: DataFrame, measure: str, output_column: str) -> DataFrame:
    """Add the sum of a measure over all rows, without shuffling them into a single partition."""
    return df.withColumn(output_column, df.selectExpr(f"sum({measure})").scalar())
