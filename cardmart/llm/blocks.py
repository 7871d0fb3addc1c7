"""Bucketed storage for document blocks, so that only lookup requests and replies are shuffled.

Encoding and substring removal both make millions of small corpus-wide lookups per task, and need
the results co-located with the text. The text is therefore written once and never shuffled:

* A ``block`` is the few megabytes that a task unpacks at once. It is one row and one row group.
* A block group (``shelf``) is several consecutive blocks whose requests are batched. Everything it sends
  to one destination is packed into one binary payload (``parcel``), far smaller than the equivalent rows.
* The bucketing key (``home``) identifies the task that wrote a block. Each task's output is one file.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import numpy.typing as npt
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardmart import scratch
from cardmart.functions.sql import derive_columns
from cardmart.llm.tasks import (
    Columns,
    arrow_schema,
    returning_memory,
    get_shuffle_partitions,
)

BLOCKS_PER_GROUP = 8
# ``monotonically_increasing_id`` increments by one within a partition, and by this stride between partitions.
_LOCAL_SHUFFLE_BLOCK_LIMIT = 1 << 33
_MIN_COMPRESSION_BYTES = 256
# Parquet readers buffer whole row groups, so limit each to one row.
_SINGLE_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": 1}


def _get_bucket_count(spark: SparkSession) -> int:
    return min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def store(blocks_df: DataFrame) -> DataFrame:
    """Write blocks to a bucketed table in the shared folder and return it, adding a ``block`` id if missing.

    Spark reads bucketing metadata only from its catalog, so the table stays registered until it has
    been loaded.
    """
    spark = blocks_df.sparkSession
    table_name = f"cardmart_blocks_{uuid.uuid4().hex}"
    numbered_df = (
        blocks_df
        if "block" in blocks_df.columns
        else derive_columns(blocks_df, block="monotonically_increasing_id()")
    )
    writer = derive_columns(
        numbered_df, home=f"block DIV {_LOCAL_SHUFFLE_BLOCK_LIMIT}"
    ).write.bucketBy(_get_bucket_count(spark), "home")
    writer.options(
        path=scratch.new_temp_path(spark, "blocks"),
        compression="zstd",
        **_SINGLE_ROW_GROUP_OPTIONS,
    )
    writer.saveAsTable(table_name, "parquet")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def cogroup_with_replies(
    blocks_df: DataFrame,
    replies_df: DataFrame,
    func: Callable[[list[dict], list[bytes]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func(blocks, payloads)`` for each stored block group, with its reply payloads sorted by sender.

    Args:
        blocks_df: A table returned by ``store``.
        replies_df: Rows of ``shelf``, ``sender`` and ``parcel``. Only this side is shuffled.
    """
    output_schema = arrow_schema(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            block_rows, reply_batches = [], []
            for batch in batches:
                block_rows += batch.filter(batch["block"].is_valid()).to_pylist()
                reply_batches.append(
                    batch.select(["sender", "parcel"]).filter(batch["block"].is_null())
                )
            payloads = (
                pa.Table.from_batches(reply_batches)
                .sort_by("sender")["parcel"]
                .to_pylist()
            )
            yield from (
                pa.record_batch(list(columns), schema=output_schema)
                for columns in func(block_rows, payloads)
            )

    # A union preserves partitioning shared by both sides, but only on a column with no table qualifier.
    keyed_blocks_df = derive_columns(
        blocks_df, shelf=f"block DIV {BLOCKS_PER_GROUP}"
    ).withColumnRenamed("home", "address")
    keyed_replies_df = derive_columns(
        replies_df,
        address=f"shelf DIV {_LOCAL_SHUFFLE_BLOCK_LIMIT // BLOCKS_PER_GROUP}",
    )
    copartitioned_df = keyed_replies_df.repartition(
        _get_bucket_count(blocks_df.sparkSession), "address"
    )
    return (
        keyed_blocks_df.unionByName(copartitioned_df, allowMissingColumns=True)
        .groupBy("address", "shelf")
        .applyInArrow(process_group, schema)
    )


def pack(content: bytes | np.ndarray) -> bytes:
    """Serialize bytes or an array into a length-prefixed payload, compressing all but short content."""
    data = content if isinstance(content, bytes) else content.tobytes()
    body = (
        data
        if len(data) < _MIN_COMPRESSION_BYTES
        else pa.compress(data, "zstd", asbytes=True)
    )
    return len(data).to_bytes(4, "little") + body


def unpack(parcel: bytes) -> bytes:
    """Return the uncompressed content of a payload created by ``pack``."""
    size = int.from_bytes(parcel[:4], "little")
    return (
        parcel[4:]
        if size < _MIN_COMPRESSION_BYTES
        else pa.decompress(parcel[4:], size, "zstd", asbytes=True)
    )


def unpack_all(payloads: list[bytes], dtype: npt.DTypeLike) -> np.ndarray:
    """Unpack payloads and concatenate their contents into one read-only array."""
    return np.frombuffer(b"".join(map(unpack, payloads)), dtype)
