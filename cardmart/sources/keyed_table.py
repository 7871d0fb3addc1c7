"""Tables with one row per key on plain Parquet, which does not support ``MERGE``.

Both implementations write only changed rows and merge on read. ``KeyedTable`` is versioned and supports
key lookups. ``ChangeLog`` reuses its folders, which suits streaming jobs that run unattended.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardmart import scratch
from cardmart.errors import IntegrityError
from cardmart.functions.sql import aliased_columns
from cardmart.schema import KEY_BUCKET
from cardmart.sources import key_buckets
from cardmart.sources.parquet import read_or_empty
from cardmart.sources.versions import Folders, Version, VersionedTables, segment_of

_ROWS_TABLE = "rows"
# A delta is compacted with the newer deltas once their total row count is this many times its own.
_COMPACTION_RATIO = 4


def _get_latest_records(
    df: DataFrame, key: Sequence[str], order_column: str
) -> DataFrame:
    value_columns = ", ".join(column for column in df.columns if column not in key)
    latest_df = df.groupBy(*key).agg(
        *aliased_columns(row=f"max_by(struct({value_columns}), {order_column})")
    )
    return latest_df.select(*key, "row.*").select(*df.columns)


def _select_segments_to_compact(
    segment_rows: Mapping[str, int], added_rows: int
) -> list[str]:
    """Return the segments to compact when adding rows. ``segment_rows`` holds their row counts, oldest first."""
    newer_rows = sum(segment_rows.values()) + added_rows
    for index, row_count in enumerate(segment_rows.values()):
        newer_rows -= row_count
        if newer_rows >= (_COMPACTION_RATIO if index else 1) * row_count:
            return list(segment_rows)[index:]
    return []


def _validate_keys_and_count(changes: DataFrame, key: Sequence[str]) -> int:
    """Return the row count, raising ``IntegrityError`` on duplicate keys or nulls in a key column."""
    key_columns = ", ".join(key)
    row_count, key_count = changes.selectExpr(
        "count(*)", f"count(DISTINCT {key_columns})"
    ).first()
    if row_count != key_count:
        raise IntegrityError(
            f"{row_count - key_count} of {row_count} rows have a null or repeated key ({key_columns})."
        )
    return row_count


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of a base segment and deltas, published together. Reads return the latest row per key.

    Each upsert writes its rows as a delta. A delta is compacted once newer deltas outgrow it, and the base
    once the deltas have as many rows as it does. This keeps both the rewrites per row over the table's
    lifetime and the deltas per read logarithmic. All segments are partitioned by ``key_buckets``.

    Attributes:
        spark: The session to read with.
        path: The table's folder.
        columns: Column names and types.
        key: The primary key columns. They must not be null.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str]

    @property
    def store(self) -> VersionedTables:
        """The versioned store backing this table."""
        return VersionedTables(self.spark, self.path)

    def _merged(self, folders: Folders, changes: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key in ``folders`` and ``changes``. The oldest segment is the largest, so it is only anti-joined."""
        schema = {**self.columns, "revision": "bigint"}
        base_folders = [
            folder for folder in folders if segment_of(folder) == segment_of(folders[0])
        ]
        base, deltas = (
            self.store.read(_ROWS_TABLE, group, schema)
            for group in (base_folders, folders[len(base_folders) :])
        )
        if changes is None and base_folders == folders:
            return base
        deltas = deltas if changes is None else deltas.unionByName(changes)
        return _get_latest_records(deltas, self.key, "revision").unionByName(
            base.join(deltas, list(self.key), "left_anti")
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version of the table, by default the current one. The result is empty before the first upsert."""
        return self._merged(
            (version or self.store.current()).folders(_ROWS_TABLE)
        ).drop("revision")

    def look_up(self, keys: DataFrame, version: Version | None = None) -> DataFrame:
        """Return the latest rows for ``keys``, reading only the files that may contain them."""
        keys = keys.selectExpr(
            *(
                f"CAST({column} AS {self.columns[column]}) AS {column}"
                for column in self.key
            )
        )
        folders = key_buckets.prune_folders(
            (version or self.store.current()).folders(_ROWS_TABLE), keys, self.key
        )
        return (
            self._merged(folders)
            .join(keys, list(self.key), "left_semi")
            .select(*self.columns)
        )

    def upsert(
        self, changes: DataFrame, base: Version | None = None, **notes: object
    ) -> None:
        """Insert rows with new keys and overwrite rows with existing keys.

        ``notes`` are published as version metadata, even if ``changes`` is empty. The table is left
        unchanged if the upsert fails at any point or finds that it was modified after version ``base``.

        Raises:
            IntegrityError: If ``changes`` has null or duplicate keys, or the table was modified after ``base``.
        """
        base = base or self.store.current()
        cast_exprs = (
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in self.columns.items()
        )
        with scratch.scope(self.spark):
            changes = scratch.materialize(
                changes.selectExpr(*cast_exprs, f"{base.number + 1}L AS revision")
            )
            segment_rows, row_count = dict(
                base.notes.get("segment_rows", {})
            ), _validate_keys_and_count(changes, self.key)
            if not row_count:
                if {**base.notes, **notes} != base.notes:
                    self.store.publish(
                        base, {_ROWS_TABLE: base.folders(_ROWS_TABLE)}, **notes
                    )
                return
            row_count += sum(
                segment_rows.pop(segment)
                for segment in _select_segments_to_compact(segment_rows, row_count)
            )
            retained_folders = [
                folder
                for folder in base.folders(_ROWS_TABLE)
                if segment_of(folder) in segment_rows
            ]
            folders_to_compact = base.folders(_ROWS_TABLE)[len(retained_folders) :]
            df = (
                self._merged(folders_to_compact, changes)
                if folders_to_compact
                else changes
            )
            level = key_buckets.get_bucket_level(row_count)
            new_folders = self.store.write(
                _ROWS_TABLE,
                key_buckets.repartition_by_bucket(df, self.key, level),
                [KEY_BUCKET],
            )
        segment_rows[segment_of(new_folders[0])] = (
            self._merged(new_folders).count() if folders_to_compact else row_count
        )
        self.store.publish(
            base,
            {_ROWS_TABLE: retained_folders + new_folders},
            segment_rows=segment_rows,
            **notes,
        )


@dataclass(frozen=True)
class ChangeLog:
    """A log of the changes in a stream's recent micro-batches. Reads return the latest row per key.

    Each batch writes only its own rows, except that every ``snapshot_every`` batches a full snapshot is
    written instead. That supersedes the earlier batches, whose folders are reused as a ring buffer. The
    table therefore holds at most two snapshots with their changes, and one of them is always complete.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str]
    snapshot_every: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        log_df = read_or_empty(
            self.spark, self.path, {**self.columns, "batch": "bigint", "slot": "int"}
        )
        return _get_latest_records(log_df, self.key, "batch").select(*self.columns)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/slot={batch_id % (2 * self.snapshot_every)}"

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch. Batch ids must be consecutive from 0; the most recent batch may be replayed."""
        batch_expr = f"{batch_id}L AS batch"
        if batch_id and batch_id % self.snapshot_every == 0:
            previous_df = self.spark.read.parquet(
                *map(self._folder, range(batch_id - self.snapshot_every, batch_id))
            )
            changes = _get_latest_records(
                changes.selectExpr(*self.columns, batch_expr).unionByName(previous_df),
                self.key,
                "batch",
            )
        changes.selectExpr(*self.columns, batch_expr).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )
