"""Read the feed as a stream of Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardmart import scratch
from cardmart.schema import FEED_SCHEMA
from cardmart.sources.csv import is_csv
from cardmart.sources.feed import read_feed


def read_feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw records from existing and newly arriving files in a folder."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession,
    feed_path: str,
    num_batches: int = 3,
    max_batch_files: int = 1000,
) -> DataFrame:
    """Replay a stored feed for a backfill, in about ``num_batches`` batches of at most ``max_batch_files`` files.

    The file limit takes precedence. A micro-batch consists of whole files, so a Parquet feed with
    enough files is streamed in place, and any other feed is first split into temporary Parquet files.
    """
    feed_df = read_feed(spark, feed_path)
    if is_csv(spark, feed_path) or len(feed_df.inputFiles()) < num_batches:
        rows_per_file = math.ceil(
            feed_df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        feed_path = scratch.new_temp_path(spark, "deliveries")
        feed_df.write.option("maxRecordsPerFile", rows_per_file).parquet(feed_path)
        feed_df = spark.read.schema(FEED_SCHEMA).parquet(feed_path)
    return read_feed_stream(
        spark,
        feed_path,
        min(math.ceil(len(feed_df.inputFiles()) / num_batches), max_batch_files),
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming job over all currently available files, blocking until it finishes."""
    writer.trigger(availableNow=True).start().awaitTermination()
