"""Skew-tolerant running values per key.

A plain window sorts all rows of a key in one task, so it is used only for non-skewed keys. The rows
of a hot key are range-partitioned into consecutive slices, each scanned in its own task. Values from
preceding slices are carried forward through a summary table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.scratch import materialize

# Up to this many rows, a single task is faster than slicing.
MIN_HOT_ROWS = 100_000
# A key with more rows than this is always sliced, regardless of table size.
MAX_UNSLICED_ROWS = 10_000_000


def _find_hot_key_hashes(rows: DataFrame, key_hash_expr: str) -> list[int]:
    """Return the hashes of keys with more than half the average rows per core, or more than ``MAX_UNSLICED_ROWS``.

    Few keys can exceed the threshold, so the result is safe to collect.
    """
    row_count = rows.count()
    half_rows_per_core = row_count // (
        2 * rows.sparkSession.sparkContext.defaultParallelism
    )
    threshold = min(max(MIN_HOT_ROWS, half_rows_per_core), MAX_UNSLICED_ROWS)
    if row_count <= threshold:
        return []
    return [
        row.hash
        for row in rows.groupBy(*aliased_columns(hash=key_hash_expr))
        .count()
        .where(f"count > {threshold}")
        .collect()
    ]


def _preceding_rows_window(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame})"


def _scan(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    latest: Mapping[str, str],
) -> DataFrame:
    window = _preceding_rows_window(partition_by, order_by)
    running_exprs = {
        name: f"last({expr}, true) {window}" for name, expr in latest.items()
    }
    return derive_columns(rows, position=f"1 + count(*) {window}", **running_exprs)


def _scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    latest: Mapping[str, str],
) -> DataFrame:
    slice_id_expr = (
        f"struct(struct({', '.join(keys)}) AS key, spark_partition_id() AS part)"
    )
    sliced_df = materialize(
        derive_columns(rows.repartitionByRange(*keys, *order_by), _slice=slice_id_expr)
    )
    sort_key = f"struct({', '.join(order_by)})"
    last_value_exprs = {
        name: f"max_by({expr}, if({expr} IS NULL, NULL, {sort_key}))"
        for name, expr in latest.items()
    }
    slice_summary_df = sliced_df.groupBy("_slice").agg(
        *aliased_columns(size="count(*)", **last_value_exprs)
    )
    window = _preceding_rows_window(["_slice.key"], ["_slice.part"])
    carryover_exprs = [f"coalesce(sum(size) {window}, 0) AS size"]
    carryover_exprs += [f"last({name}, true) {window} AS {name}" for name in latest]
    carryover_df = slice_summary_df.selectExpr(
        "_slice", f"struct({', '.join(carryover_exprs)}) AS _before"
    )
    scanned_df = _scan(
        sliced_df.join(carryover_df, "_slice"), ["_slice"], order_by, latest
    )
    running_exprs = {name: f"coalesce({name}, _before.{name})" for name in latest}
    return derive_columns(
        scanned_df, position="position + _before.size", **running_exprs
    ).drop("_slice", "_before")


def add_running_values(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **latest: str
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, along with values from preceding rows.

    Args:
        rows: A materialized table, since it is read more than once.
        keys: The columns to partition by; nulls compare as equal.
        order_by: The columns that order the rows of a key, with no ties.
        latest: Maps each output column to an expression. The column holds the expression's last
            non-null value over the key's preceding rows, so a ``struct`` yields the previous row.
    """
    key_hash_expr = f"xxhash64({', '.join(keys)})"
    hot_key_hashes = _find_hot_key_hashes(rows, key_hash_expr)
    if not hot_key_hashes:
        return _scan(rows, keys, order_by, latest)
    is_hot_key = f"{key_hash_expr} IN ({', '.join(map(str, hot_key_hashes))})"
    non_skewed_df = _scan(rows.where(f"NOT {is_hot_key}"), keys, order_by, latest)
    return non_skewed_df.unionByName(
        _scan_in_slices(rows.where(is_hot_key), keys, order_by, latest)
    )
