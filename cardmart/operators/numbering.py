"""Gapless global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cardmart.functions.sql import nested_literal, derive_columns, aliased_columns
from cardmart.scratch import materialize


def _sort_with_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    position_exprs = (
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS _place",
    )
    return df.orderBy(*order_by).selectExpr("*", *position_exprs)


def _global_offset_expr(
    start: int,
    position_expr: str,
    partition_stats: Iterable[tuple[int, int | None, int]],
) -> str:
    """Build an expression mapping local positions to global ones, given each partition's id, first position and size."""
    partition_stats = sorted(partition_stats)
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, first_position, size in partition_stats:
        offsets[partition_id] = start - (first_position or 0)
        start += size
    return f"{position_expr} + {nested_literal(offsets, 'array<bigint>')}[_part]"


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_column``. ``order_by`` must uniquely identify a row.

    Rows are range-partitioned, sorted and materialized with their position within the partition.
    One row count per partition is then collected to compute each partition's offset. The result
    reads the materialized table, so it is cheap to reuse.
    """
    sorted_df = materialize(_sort_with_positions(df, order_by))
    partition_stats = (
        sorted_df.groupBy("_part")
        .agg(*aliased_columns(first="min(_place)", size="count(*)"))
        .collect()
    )
    return derive_columns(
        sorted_df,
        **{output_column: _global_offset_expr(start, "_place", partition_stats)},
    ).drop("_part", "_place")


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the sum of an integer column over all preceding rows, using the same approach as ``number_rows``."""
    sorted_df = materialize(_sort_with_positions(df, order_by))
    partition_stats = (
        sorted_df.groupBy("_part")
        .agg(*aliased_columns(first="0", size=f"sum({value_column})"))
        .collect()
    )
    local_prefix_sum = f"sum({value_column}) OVER (PARTITION BY _part ORDER BY _place) - {value_column}"
    return derive_columns(
        sorted_df,
        **{output_column: _global_offset_expr(0, local_prefix_sum, partition_stats)},
    ).drop("_part", "_place")


def number_rows_and_subset(
    df: DataFrame, order_by: Sequence[str], condition: str
) -> DataFrame:
    """Add two zero-based row numbers in a single shuffle, using the same approach as ``number_rows``.

    ``number`` covers all rows. ``chosen_number`` covers the rows that match ``condition`` and is null
    for the rest.
    """
    regrouped_df = _sort_with_positions(
        derive_columns(df, _chosen=condition), order_by
    ).sortWithinPartitions("_chosen", "_place")
    sorted_df = materialize(
        derive_columns(regrouped_df, _own="monotonically_increasing_id()")
    )
    sorted_df = derive_columns(sorted_df, _own="if(_chosen, _own, NULL)")
    aggregates = aliased_columns(
        first="min(_place)",
        size="count(*)",
        own_first="min(_own)",
        own_size="count(_own)",
    )
    partition_stats = sorted_df.groupBy("_part").agg(*aggregates).collect()
    return derive_columns(
        sorted_df,
        number=_global_offset_expr(0, "_place", (row[:3] for row in partition_stats)),
        chosen_number=_global_offset_expr(
            0, "_own", ((row[0], *row[3:]) for row in partition_stats)
        ),
    ).drop("_chosen", "_part", "_place", "_own")
