"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage and survives the loss of any executor. Unlike a cache, it also lets
later steps read single columns, and gives Spark a true size to choose join strategies by. Only in
local mode may the setting be absent; a temporary folder then stands in until the process ends.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardmart import files
from cardmart.errors import MissingInputError
from cardmart.session import is_local

# Target number of rows per task and output file for narrow ID tables.
IDS_PER_TASK = 50_000

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise MissingInputError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cardmart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(temp_dir.name)
    return spark.sparkContext.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root, registering it for cleanup if a ``scope`` is active."""
    path = (
        f"{_get_scratch_root(spark).rstrip('/')}/cardmart-{purpose}-{uuid.uuid4().hex}"
    )
    scoped_paths = _folders_in_scope.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads it."""
    return _written(rows, new_temp_path(rows.sparkSession, "table"))


def materialize_ids(rows: DataFrame, size: int) -> DataFrame:
    """Coalesce and materialize a narrow ID table derived from about ``size`` input rows.

    Tables shrink as an iterative algorithm converges. With one file per shuffle partition, file-open
    overhead would dominate later steps, and Parquet footers would make a tiny table look too large to broadcast.
    """
    return materialize(
        rows.coalesce(
            max(rows.sparkSession.sparkContext.defaultParallelism, size // IDS_PER_TASK)
        )
    )


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` and delete the intermediate tables it created."""
    path = new_temp_path(spark, "table")
    with scope(spark):
        return _written(steps(), path)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the paths allocated by ``new_temp_path`` inside the block when it exits.

    DataFrames that depend on those paths must not be used afterwards. Intermediate tables created
    outside any scope are retained, like Spark's own checkpoints.
    """
    scoped_paths: list[str] = []
    token = _folders_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in scoped_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
