"""Exact global ranking at any scale, using parallel sorting by regular sampling (PSRS).

Follows Shi and Schaeffer (Journal of Parallel and Distributed Computing, 1992):

1. Each task sorts its rows into runs.
2. Every run is sampled at the same fixed stride, and evenly spaced samples become the splitters. This
   bounds each partition to about twice the average size, regardless of score skew or ties.
3. Runs are split at the splitters, and each segment is shuffled to its partition with its offset in the run.
4. Each partition merges its segments. Their offsets sum to the row count of all preceding partitions.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardmart.llm.tasks import (
    Columns,
    chunk_by_size,
    split_to_binary_array,
    concat_binary_values,
    map_batches,
    get_shuffle_partitions,
)
from cardmart.operators.numbering import number_rows
from cardmart.scratch import materialize

# The splitters are sent to every task, so the partition count is capped. Past the cap, partitions get larger.
MAX_PARTS = 1 << 16

# Each row is encoded as a 16-byte sort key. The XOR masks make byte order match score descending, id ascending.
_KEY_DTYPE = np.dtype("S16")
_KEY_XOR_MASKS = np.array([(1 << 63) - 1, -(1 << 63)], np.int64)


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    pairs = np.column_stack([column.to_numpy() for column in batch.columns])
    return (pairs ^ _KEY_XOR_MASKS).astype(">i8").view(_KEY_DTYPE).ravel()


def _decode_ids(keys: np.ndarray) -> np.ndarray:
    return keys.view(">i8")[1::2] ^ _KEY_XOR_MASKS[1]


def _sort_runs(run_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in chunk_by_size(map(_keys, batches), len, run_rows):
        keys = np.concatenate(chunk)
        for start in range(0, len(keys), run_rows):
            run = np.sort(keys[start : start + run_rows])
            yield [len(run)], [run.tobytes()]


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(run.as_buffer(), _KEY_DTYPE)
        for batch in batches
        for run in batch["run"]
    )


def _sample_runs(stride: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for run in _read_runs(batches):
        samples = run[stride - 1 :: stride]
        yield (split_to_binary_array(samples, np.arange(len(samples) + 1)),)


def _compute_splitters(runs_df: DataFrame, run_rows: int) -> np.ndarray:
    """Return the upper bound of each partition but the last. Spark sorts the samples; only splitters are collected."""
    run_count, row_count = runs_df.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(size), 1)"
    ).first()
    num_partitions = min(
        max(
            get_shuffle_partitions(runs_df.sparkSession),
            math.ceil(row_count / run_rows),
        ),
        MAX_PARTS,
    )
    stride = max(row_count // (num_partitions * run_count), 1)
    samples_df = map_batches(
        runs_df.select("run"), functools.partial(_sample_runs, stride), "key binary"
    )
    splitters_df = number_rows(samples_df, ["key"], "place").where(
        col("place") % math.ceil(row_count / stride / num_partitions) == 0
    )
    return np.sort(
        concat_binary_values(splitters_df.select("key").toArrow()["key"], _KEY_DTYPE)
    )


def _partition_runs(
    splitters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for run in _read_runs(batches):
        bounds = np.concatenate(
            [[0], np.searchsorted(run, splitters, "right"), [len(run)]]
        )
        yield np.arange(len(splitters) + 1, dtype=np.int32), bounds[
            :-1
        ], split_to_binary_array(run, bounds)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rank_offset = 0
    segments = [np.empty(0, _KEY_DTYPE)]
    for batch in batches:
        rank_offset += int(batch["prefix"].to_numpy().sum())
        segments.append(concat_binary_values(batch["segment"], _KEY_DTYPE))
    # NumPy's stable sort detects the presorted segments, so it only has to merge them.
    merged = np.sort(np.concatenate(segments), kind="stable")
    yield _decode_ids(merged), np.arange(rank_offset + 1, rank_offset + 1 + len(merged))


def compute_exact_ranks(
    df: DataFrame, score_col: str, key_col: str, run_rows: int = 1 << 21
) -> DataFrame:
    """Return each row's key and 1-based ``rank``, ordered by score descending, then by key ascending.

    Args:
        df: Input with the integer columns ``score_col`` and ``key_col``. Keys must be unique. Rows with
            a null in either column are dropped.
        run_rows: Target number of rows in memory per task, at 16 bytes each. Does not affect the ranks.
    """
    pairs_df = df.select(
        col(score_col).cast("long").alias("score"),
        col(key_col).cast("long").alias("key"),
    ).dropna()
    runs_df = materialize(
        map_batches(
            pairs_df, functools.partial(_sort_runs, run_rows), "size long, run binary"
        )
    )
    splitters = _compute_splitters(runs_df, run_rows)
    segments_df = map_batches(
        runs_df.select("run"),
        functools.partial(_partition_runs, splitters),
        "part int, prefix long, segment binary",
    )
    return map_batches(
        segments_df.repartitionById(len(splitters) + 1, "part"),
        _merge_runs,
        "key long, rank long",
    ).toDF(key_col, "rank")
