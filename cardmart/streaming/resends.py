"""Deduplicate raw records that upstream senders deliver more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardmart.functions.sql import aliased_columns
from cardmart.schema import FEED_COLUMNS, to_ddl

_RECORD_COLUMNS = {"id_registro": "bigint", **dict.fromkeys(FEED_COLUMNS, "string")}


def deduplicate_stream(stream_df: DataFrame, folder: str) -> DataStreamWriter:
    """Append the first occurrence of each record to a table, however late its duplicates arrive.

    Records are duplicates if all 31 feed columns match. The state holds a SHA-256 digest and a running
    count per record, and a record is new if its count in the batch equals that running count. Both
    counts are partially aggregated before the shuffle, so a heavily duplicated record causes no skew.
    """

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = aliased_columns(
            is_new="count(record) = max(copies_so_far)", record="first(record, true)"
        )
        new_records_df = (
            batch_df.groupBy("digest")
            .agg(*aggregations)
            .where("is_new")
            .select("record.*")
        )
        new_records_df.write.parquet(
            f"{folder}/records/batch={batch_id}", mode="overwrite"
        )

    digest_expr = f"unhex(sha2(to_json(array({', '.join(FEED_COLUMNS)})), 256))"
    records_df = stream_df.select(
        *aliased_columns(
            digest=digest_expr, record=f"struct({', '.join(_RECORD_COLUMNS)})"
        )
    )
    running_counts_df = records_df.groupBy("digest").agg(
        *aliased_columns(copies_so_far="count(*)")
    )
    writer = records_df.unionByName(
        running_counts_df, allowMissingColumns=True
    ).writeStream.outputMode("update")
    return writer.foreachBatch(append_new_records).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def read_deduplicated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``deduplicate_stream``."""
    return (
        spark.read.schema(to_ddl(_RECORD_COLUMNS))
        .parquet(f"{folder}/records")
        .select(*_RECORD_COLUMNS)
    )
