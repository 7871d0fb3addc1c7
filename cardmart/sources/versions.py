"""Versioned Parquet tables with atomic commits: write new folders, then publish them.

Every write goes to a new, immutable ``segment=`` folder of its table. A version is a small manifest
file in ``_versions`` that lists each table's current folders and is committed with a single rename.
Multi-table changes are therefore atomic, a job that fails at any point leaves the last version
intact, and concurrent readers are unaffected. Nothing is deleted: ``unused`` lists the folders that
can be removed once their readers have finished.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cardmart import files
from cardmart.errors import IntegrityError, MissingInputError
from cardmart.functions.sql import create_literal_df
from cardmart.schema import to_ddl

SEGMENT = "segment"

# Paths relative to the table root, such as ``segment=s1f3a`` or ``segment=s1f3a/year=2025``.
Folders = list[str]

_publish_lock = threading.Lock()


@dataclass(frozen=True)
class Version:
    """The manifest of a published version: each table's folders, plus writer metadata in ``notes``."""

    number: int = 0
    tables: Mapping[str, Folders] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def folders(self, table: str) -> Folders:
        """Return a table's folders, or an empty list if the table does not exist."""
        return self.tables.get(table, [])


def _new_segment_name() -> str:
    return f"{SEGMENT}=s{uuid.uuid4().hex[:16]}"


def segment_of(folder: str) -> str:
    """Return the value of the ``segment`` column for a folder."""
    return folder.partition("/")[0].removeprefix(f"{SEGMENT}=")


def get_partition(folder: str) -> str:
    """Return a folder's partition, such as ``year=2025``, or an empty string if the table is unpartitioned."""
    return folder.partition("/")[2]


@dataclass(frozen=True)
class VersionedTables:
    """A set of tables that share a location and are versioned together."""

    spark: SparkSession
    location: str

    def current(self) -> Version:
        """Return the latest published version."""
        path = files.find_last_match(self.spark, f"{self.location}/_versions/*.json")
        return (
            Version(**json.loads(files.read_text(self.spark, path)))
            if path
            else Version()
        )

    def read(
        self, table: str, folders: Folders, columns: Mapping[str, str]
    ) -> DataFrame:
        """Read the given folders of a table. ``columns`` may include ``segment``."""
        if not folders:
            return create_literal_df(self.spark, [], to_ddl(columns))
        root = f"{self.location}/{table}"
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", root)
        return reader.parquet(*(f"{root}/{folder}" for folder in folders)).selectExpr(
            *columns
        )

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Folders:
        """Write ``df`` as a new, unpublished segment and return its folders."""
        root = f"{self.location}/{table}"
        segment = _new_segment_name()
        df.write.parquet(f"{root}/{segment}", partitionBy=list(partition_by))
        return files.matches(
            self.spark,
            root,
            "/".join([segment, *(f"{column}=*" for column in partition_by)]),
        )

    def write_empty(
        self, table: str, columns: Mapping[str, str], partition_by: Sequence[str] = ()
    ) -> Folders:
        """Like ``write``, but write a single empty file, with every partition column set to 0."""
        folder = "/".join(
            [_new_segment_name(), *(f"{column}=0" for column in partition_by)]
        )
        self.read(table, [], columns).drop(*partition_by).write.parquet(
            f"{self.location}/{table}/{folder}"
        )
        return [folder]

    def publish(
        self, base: Version, changes: Mapping[str, Folders], **notes: object
    ) -> None:
        """Atomically commit a new version in which each table in ``changes`` has the given folders.

        Raises:
            IntegrityError: If a concurrent writer has changed any of these tables or notes since ``base``.
        """
        with _publish_lock:
            current = self.current()
            conflicts = [
                table
                for table in changes
                if current.folders(table) != base.folders(table)
            ]
            conflicts = conflicts or [
                name
                for name in notes
                if current.notes.get(name) != base.notes.get(name)
            ]
            if conflicts:
                raise IntegrityError(
                    f"Another job has changed {', '.join(conflicts)} meanwhile. Run this one again."
                )
            version = Version(
                current.number + 1,
                {**current.tables, **changes},
                {**current.notes, **notes},
            )
            path = f"{self.location}/_versions/{version.number:012}.json"
            files.create_text(self.spark, path, json.dumps(asdict(version)))

    def unused(self) -> list[str]:
        """List unreferenced folders: those that were replaced, or written but not (yet) published."""
        version = self.current()
        if not version.number:
            raise MissingInputError(f"Nothing has been published at {self.location}.")
        live_folders = {
            f"{table}/{folder}"
            for table, folders in version.tables.items()
            for folder in folders
        }
        live_segments = {"/".join(folder.split("/")[:2]) for folder in live_folders}
        segments, partitions = (
            files.matches(self.spark, self.location, f"*/{SEGMENT}=*{suffix}")
            for suffix in ("", "/*=*")
        )
        unused = [segment for segment in segments if segment not in live_segments]
        unused += [
            path
            for path in partitions
            if path not in live_folders and path.rpartition("/")[0] in live_segments
        ]
        return [f"{self.location}/{folder}" for folder in sorted(unused)]
