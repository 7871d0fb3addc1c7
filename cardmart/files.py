"""File system helpers built on Spark's configured Hadoop FileSystem."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from cardmart.errors import IntegrityError, MissingInputError


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    return bool(_glob_statuses(spark, pattern))


def matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, relative to that folder."""
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString()
        for status in _glob_statuses(spark, f"{folder}/{pattern}")
    )
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or None if there is no match."""
    statuses = _glob_statuses(spark, pattern)
    return statuses[-1].getPath().toString() if statuses else None


def sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    return [status.getLen() for status in _glob_statuses(spark, pattern)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file; raise ``IntegrityError`` if it already exists."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise IntegrityError(
            f"{path} could not be created; another job may have made it."
        )


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of ``name.parquet`` in a folder, falling back to ``name.csv``; None if neither exists."""
    candidates = (f"{folder}/{name}.{extension}" for extension in ("parquet", "csv"))
    return next((path for path in candidates if exists(spark, path)), None)


def require_table(spark: SparkSession, folder: str, name: str) -> str:
    """Like ``find_table``, but raise ``MissingInputError`` if the table does not exist."""
    path = find_table(spark, folder, name)
    if path is None:
        raise MissingInputError(f"{folder} has no {name}.parquet or {name}.csv")
    return path
