"""Warehouse maintenance that needs only the stored tables: load rollback and small-file compaction."""

from __future__ import annotations

import itertools
import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from cardmart import files, scratch
from cardmart.errors import MissingInputError
from cardmart.schema import (
    DERIVED_TABLES,
    DIMENSIONS,
    FACT,
    KEY_BUCKET,
    LOAD_NUMBER,
    LOADS,
    QUARANTINE,
    Dimension,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources import key_buckets
from cardmart.sources.versions import SEGMENT, Folders, get_partition, segment_of
from cardmart.sources.warehouse import WarehouseTransaction, Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20


def _read_with_segment(change: WarehouseTransaction, table: Table) -> DataFrame:
    return change.read(table, **{SEGMENT: "string"})


def _find_affected_segments(
    change: WarehouseTransaction, table: Table, df: DataFrame
) -> tuple[Folders, int]:
    """Return the folders of the segments containing the rows of ``df``, and the total row count."""
    segment_counts = dict(df.groupBy(SEGMENT).count().collect())
    return [
        folder
        for folder in change.folders(table)
        if segment_of(folder) in segment_counts
    ], sum(segment_counts.values())


def _remove_load(change: WarehouseTransaction, table: Table, number: int) -> int:
    folders, removed_count = _find_affected_segments(
        change,
        table,
        _read_with_segment(change, table).where(f"{LOAD_NUMBER} = {number}"),
    )
    if folders:
        change.add(
            table,
            change.read(table, folders).where(f"{LOAD_NUMBER} <> {number}"),
            instead_of=folders,
        )
    return removed_count


def _remove_unused_members(change: WarehouseTransaction, dimension: Dimension) -> int:
    referenced_ids_df = change.read(FACT).select(dimension.id).distinct()
    members_df = _read_with_segment(change, dimension).select(dimension.id, SEGMENT)
    unreferenced_df = scratch.materialize(
        members_df.join(referenced_ids_df, dimension.id, "left_anti")
    )
    folders, removed_count = _find_affected_segments(change, dimension, unreferenced_df)
    if folders:
        retained_df = change.read(dimension, folders).join(
            unreferenced_df, dimension.id, "left_anti"
        )
        change.add(dimension, retained_df, instead_of=folders)
    return removed_count


def withdraw_load(warehouse: Warehouse, load_id: str) -> dict[Table, int]:
    """Delete a load's facts and rejects, then all unreferenced dimension members; return the deleted row counts.

    Only the affected segments are rewritten, and ids are preserved. The withdrawal is committed
    atomically, so an interrupted run has no effect. The operation is idempotent, and the load id
    can be reused for a corrected delivery.

    Raises:
        MissingInputError: If the load never existed in the warehouse.
    """
    change = warehouse.begin()
    load_number = warehouse.load_number(load_id)
    progress = change.progress
    if load_number is None:
        if load_id not in progress.withdrawn:
            raise MissingInputError(
                f"The warehouse at {warehouse.location} has no load {load_id!r}."
            )
        log.info("Load %s has already been withdrawn", load_id)
        return dict.fromkeys(DERIVED_TABLES, 0)

    spark = warehouse.spark
    removed_fact_count, *_ = run_concurrently(
        spark,
        (
            partial(_remove_load, change, table, load_number)
            for table in (FACT, QUARANTINE, LOADS)
        ),
    )
    with scratch.scope(spark):
        removed_member_counts = run_concurrently(
            spark,
            (
                partial(_remove_unused_members, change, dimension)
                for dimension in DIMENSIONS
            ),
        )
    change.publish(replace(progress, withdrawn=[*progress.withdrawn, load_id]))
    return dict(zip(DERIVED_TABLES, [*removed_member_counts, removed_fact_count]))


def get_file_sizes(
    warehouse: Warehouse, table: Table, folders: Folders | None = None
) -> dict[str, list[int]]:
    """Return the data file sizes in bytes for each folder. Defaults to the table's current folders."""
    folders = warehouse.begin().folders(table) if folders is None else folders
    return {
        folder: files.sizes(warehouse.spark, f"{warehouse.path(table)}/{folder}/part-*")
        for folder in folders
    }


def _plan_merges(
    file_sizes: dict[str, list[int]], target_bytes: int
) -> Iterator[tuple[Folders, list[int]]]:
    """Yield the folders to merge and their file sizes for each partition where merging reduces the file count.

    A folder qualifies if its average file size is under half the target, or if its entire partition
    is smaller than the target.
    """
    folders_by_partition = defaultdict(list)
    for folder in file_sizes:
        folders_by_partition[get_partition(folder)].append(folder)
    for folders in folders_by_partition.values():
        if sum(sum(file_sizes[folder]) for folder in folders) >= target_bytes:
            folders = [
                folder
                for folder in folders
                if 2 * sum(file_sizes[folder]) < len(file_sizes[folder]) * target_bytes
            ]
        small_file_sizes = [size for folder in folders for size in file_sizes[folder]]
        if math.ceil(sum(small_file_sizes) / target_bytes) < len(small_file_sizes):
            yield folders, small_file_sizes


def _group_by_target_level(
    merges: list[tuple[Folders, list[int]]], target_bytes: int
) -> dict[int, Folders]:
    """Group key bucket folders by the level they will be merged into. Full buckets are split."""
    folders_by_level = defaultdict(list)
    for folders, sizes in merges:
        num_splits = min(
            math.ceil(sum(sizes) / min(target_bytes, key_buckets.BUCKET_BYTES)),
            len(sizes),
        )
        folders_by_level[
            min(
                key_buckets.level_of(folders[0]) + num_splits.bit_length() - 1,
                key_buckets.MAX_LEVEL,
            )
        ] += folders
    return folders_by_level


def _merge_in_order(
    change: WarehouseTransaction, table: Table, folders: Folders, file_count: int
) -> None:
    # Sorting by id clusters each load's rows, so readers can skip data from other loads.
    repartitioned_df = change.read(table, folders).repartitionByRange(
        file_count, table.id
    )
    change.add(
        table,
        repartitioned_df.sortWithinPartitions(*table.partition_by, table.id),
        instead_of=folders,
    )


def _compact_table(
    warehouse: Warehouse, change: WarehouseTransaction, table: Table, target_bytes: int
) -> None:
    # Merged data compresses better, so the new files may be small enough to merge again.
    while merges := list(
        _plan_merges(
            get_file_sizes(warehouse, table, change.folders(table)), target_bytes
        )
    ):
        if KEY_BUCKET in table.partition_by:
            for level, folders in _group_by_target_level(merges, target_bytes).items():
                change.add(
                    table, change.read(table, folders), instead_of=folders, level=level
                )
            continue
        # Each file is written by one task, so compacting one partition at a time would leave most cores idle.
        merge_jobs = (
            (folders, math.ceil(sum(sizes) / target_bytes)) for folders, sizes in merges
        )
        for batch in itertools.batched(
            merge_jobs, warehouse.spark.sparkContext.defaultParallelism
        ):
            run_concurrently(
                warehouse.spark,
                (partial(_merge_in_order, change, table, *job) for job in batch),
            )


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files across loads into files of about ``target_bytes``.

    Rows are unchanged, including their load numbers. Folders of large files are skipped, so
    compaction is idempotent. All tables are committed in one atomic transaction.
    """
    if target_bytes < 1:
        raise ValueError("The target file size must be positive.")
    warehouse.require(*DERIVED_TABLES)
    change = warehouse.begin()
    tables = (*DERIVED_TABLES, QUARANTINE, LOADS)
    run_concurrently(
        warehouse.spark,
        (
            partial(_compact_table, warehouse, change, table, target_bytes)
            for table in tables
        ),
    )
    change.publish()
