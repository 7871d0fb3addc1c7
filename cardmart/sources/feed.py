"""Read the raw transaction feed from a Parquet table or from CSV files with headers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart import files
from cardmart.errors import LayoutError, MissingInputError
from cardmart.functions.sql import without_codegen
from cardmart.functions.text import nullify_markers
from cardmart.schema import FEED_COLUMNS, MALFORMED_FIELDS, POSITION_COLUMNS
from cardmart.sources.csv import CsvFiles, is_csv

# A Parquet row group can be this large, and is always read by a single task.
ROW_GROUP_BYTES = 128 << 20
# Roughly 15,000 records. Anything smaller is not worth a separate task.
TASK_BYTES = 1 << 20
# Up to this ratio of the busiest core's load to the average, waiting for that core is cheaper than a shuffle.
_MAX_SKEW_RATIO = 1.25
# Hash partitioning is balanced from this many records per task. Range partitioning always is, but its
# sampling pass reads every column again.
_RECORDS_PER_HASH_BLOCK = 1000


@dataclass(frozen=True)
class CsvDelivery:
    """Metadata that CSV files lack and that a Parquet feed stores in its columns.

    Attributes:
        first_id: The ``id_registro`` of the first record. Ids are consecutive across files, in file
            name order.
        day: The ``fecha_lote`` of the records. Defaults to the date on which they are read.
        keep_malformed: Keep records with extra fields for quarantine instead of failing. Their feed
            columns are null and their raw fields are in ``campos``. Every record gets a ``field_count``.
    """

    first_id: int = 1
    day: date | None = None
    keep_malformed: bool = False


def require_columns(rows: DataFrame, required: Sequence[str] = FEED_COLUMNS) -> None:
    """Raise ``LayoutError`` listing any missing required columns. Extra columns are allowed."""
    missing = [column for column in required if column not in rows.columns]
    if missing:
        raise LayoutError(
            f"The feed lacks these required columns: {', '.join(missing)}"
        )


def _read_feed_csv(
    spark: SparkSession, path: str, optional: Sequence[str], delivery: CsvDelivery
) -> DataFrame:
    csv_files = CsvFiles.open(spark, path)
    csv_files.require(FEED_COLUMNS)
    column_exprs = {
        "id_registro": f"number + {delivery.first_id}L",
        "fecha_lote": f"DATE '{delivery.day or date.today()}'",
    }
    for column in (*FEED_COLUMNS, *optional):
        in_header = [column in header for header in csv_files.headers.values()]
        if any(in_header):
            column_exprs[column] = (
                f"if(malformed, NULL, {nullify_markers(csv_files.cell(column))})"
            )
        if any(in_header) and not all(in_header):
            column_exprs[f"has_{column}"] = csv_files.per_header(in_header, "boolean")
    # One column is enough to keep the projection out of whole-stage codegen. Use the amount, as cleaning always reads it.
    column_exprs["monto_transaccion"] = without_codegen(
        column_exprs["monto_transaccion"]
    )
    if delivery.keep_malformed:
        column_exprs |= {
            MALFORMED_FIELDS: "if(malformed, fields, NULL)",
            "field_count": "size(fields)",
        }
    records = csv_files.split(keep_malformed=delivery.keep_malformed)
    return records.selectExpr(
        *(f"{expression} AS {name}" for name, expression in column_exprs.items())
    )


def read_feed(
    spark: SparkSession,
    path: str,
    optional: Sequence[str] = (),
    delivery: CsvDelivery | None = None,
) -> DataFrame:
    """Read the feed: ``id_registro``, ``fecha_lote``, the 31 text columns and any ``optional`` columns present.

    ``path`` is read as CSV if it ends in ``.csv`` or is a folder of such files, and as Parquet otherwise.
    CSV fields are mapped by each file's own header, and null markers are converted to null. An optional
    column present in only some files also gets a ``has_<column>`` flag.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"The feed does not exist: {path}")
    if is_csv(spark, path):
        return _read_feed_csv(spark, path, optional, delivery or CsvDelivery())
    feed = spark.read.parquet(path)
    require_columns(feed, POSITION_COLUMNS + FEED_COLUMNS)
    return feed.selectExpr(
        *POSITION_COLUMNS,
        *FEED_COLUMNS,
        *(column for column in optional if column in feed.columns),
    )


def rebalance_feed(feed: DataFrame) -> DataFrame:
    """Repartition the feed by ``id_registro`` if its row groups would leave cluster cores idle.

    Cleaning a record costs far more than shuffling it, and a daily batch is often a single row group. Larger
    tables already use every core, as do tables of many evenly sized files and CSV files, which are split by byte range.
    """
    plan_leaves = feed._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = plan_leaves.head().stats().sizeInBytes()
    num_cores = feed.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(size_bytes // TASK_BYTES, num_cores)
    if (
        plan_leaves.size() > 1
        or num_tasks < 2
        or size_bytes >= num_cores * ROW_GROUP_BYTES
    ):
        return feed
    partition_counts = (
        feed.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    max_rows, avg_rows = partition_counts.selectExpr(
        f"ceil(count(*) / {num_tasks}) * max(count)", f"sum(count) / {num_tasks}"
    ).first()
    if not avg_rows or max_rows <= _MAX_SKEW_RATIO * avg_rows:
        return feed
    repartition = (
        feed.repartition
        if avg_rows >= _RECORDS_PER_HASH_BLOCK
        else feed.repartitionByRange
    )
    return repartition(num_tasks, "id_registro")
