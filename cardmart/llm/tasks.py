"""Helpers for running NumPy code over the rows of a Spark task in size-bounded chunks of text."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmart.llm.corpus import is_valid_text
from cardmart.session import add_package_to_worker_path

# Intermediate arrays use about 50 bytes per character, so this keeps them close to CPU cache size.
CHUNK_CHARACTERS = 1 << 18
_ROW_CONVERSION_BATCH_SIZE = 256
_MAX_BUFFERED_COUNTS = 1 << 20

# Equal-length lists or arrays, one per column, in schema order.
Columns = Sequence[Sequence]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def chunk_by_size[Item](
    items: Iterable[Item], size_of: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield the items in order, in chunks that end once their total size reaches or exceeds ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_of(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _estimate_text_size(text: str) -> int:
    """Return the text length plus a per-row overhead, so that empty texts also count towards the chunk size."""
    return len(text) + 32


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting a small slice at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_CONVERSION_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_CONVERSION_BATCH_SIZE).columns
                )
            )


def iter_tables_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Yield one table for each run of consecutive rows with equal values in the integer key columns."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    for _, group in itertools.groupby(
        iter_keyed_slices(), lambda keyed_slice: keyed_slice[0]
    ):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in group])


def split_to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``bounds`` and return the bytes of each slice as an Arrow binary array."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def concat_binary_values(
    column: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike
) -> np.ndarray:
    """Concatenate the values of a binary column into one read-only NumPy array."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(values)], values), pa.scalar(b"", values.type)
    )
    return np.frombuffer(joined.as_buffer(), dtype)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[tuple[list, list[str]]]:
    """Yield ``(keys, texts)`` from batches of (key, text) rows, in chunks of about ``limit`` characters."""
    for chunk in chunk_by_size(
        iter_rows(batches), lambda row: _estimate_text_size(row[1]), limit
    ):
        yield [key for key, _ in chunk], [text for _, text in chunk]


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release freed memory to the OS after the block, since Spark reuses Python workers across tasks.

    Arrow's default allocator would retain much of it, so the worker uses the system allocator, as NumPy does.
    """
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    yield
    pool.release_unused()


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns instead of record batches."""
    add_package_to_worker_path(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            yield from (
                pa.record_batch(list(columns), schema=output_schema)
                for columns in func(batches)
            )

    return df.mapInArrow(apply, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list, list[str]], Columns],
    schema: str,
    limit: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Call ``func(keys, texts)`` on chunks of a (key, text) DataFrame. A text is never split across chunks."""
    return map_batches(
        df,
        lambda batches: (func(*chunk) for chunk in iter_text_chunks(batches, limit)),
        schema,
    )


def map_text_column(
    text: Column | str, func: Callable[[list[str]], Columns], schema: str
) -> Column:
    """Map a text column to a struct column with a vectorized function. Nulls are passed as empty strings."""
    add_package_to_worker_path(SparkSession.active())
    output_schema = arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        values = (value for (value,) in iter_rows([pa.record_batch([texts], ["text"])]))
        with returning_memory():
            results = map(
                func, chunk_by_size(values, _estimate_text_size, CHUNK_CHARACTERS)
            )
            return pa.concat_batches(
                [
                    pa.record_batch(list(columns), schema=output_schema)
                    for columns in results
                ]
            ).to_struct_array()

    return arrow_udf(apply, StructType.fromDDL(schema))(is_valid_text(text))


def count_grams(
    labelled_df: DataFrame, extract_grams: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each ``gram`` per ``label``, given a DataFrame of a string label and a text.

    ``extract_grams`` maps texts to 64-bit keys. Counts are pre-aggregated within each task before
    Spark sums them, so a frequent n-gram costs one shuffled row per task.
    """

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in iter_text_chunks(batches, CHUNK_CHARACTERS):
            for label in set(labels):
                label_texts = [
                    text for row_label, text in zip(labels, texts) if row_label == label
                ]
                grams, counts = np.unique(
                    extract_grams(label_texts).view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    [pa.repeat(label, len(grams)), grams, counts],
                    ["label", "gram", "count"],
                )

    def count_per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buffered_batches in chunk_by_size(
            count_per_chunk(batches), len, _MAX_BUFFERED_COUNTS
        ):
            groups = pa.Table.from_batches(buffered_batches).group_by(
                ["label", "gram"], use_threads=False
            )
            sums = groups.aggregate([("count", "sum")]).select(
                ["label", "gram", "count_sum"]
            )
            yield from (batch.columns for batch in sums.to_batches())

    partial_counts_df = map_batches(
        labelled_df, count_per_task, "label string, gram bigint, count bigint"
    )
    return partial_counts_df.groupBy("label", "gram").agg(F.sum("count").alias("count"))
