"""Hash-partition a table by key, so that looking up a few keys reads only a few files.

Buckets are numbered like the nodes of a binary heap. Bucket 0 covers the whole key space, 1 and 2 each
cover half, 3 to 6 a quarter, and so on. Each write picks the level that produces reasonably sized files,
so a daily batch takes one folder and a billion dimension members take thousands, and both can belong to
the same table. A key maps to exactly one bucket per level.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardmart.functions.sql import derive_columns
from cardmart.schema import KEY_BUCKET
from cardmart.sources.versions import Folders, get_partition, segment_of

BUCKET_ROWS = 1 << 17
# Approximate Parquet size of BUCKET_ROWS dimension members.
BUCKET_BYTES = 4 << 20
# Lookups collect bucket ids to the driver, so the bucket count is capped. Past the cap, buckets grow larger.
MAX_LEVEL = 16
# A lookup opens a file in every segment, so a level with more segments than this needs compaction.
MAX_SEGMENTS = 7


def get_bucket_level(rows: int) -> int:
    """Return the lowest level with at most ``BUCKET_ROWS`` rows per bucket, capped at ``MAX_LEVEL``."""
    return min((max(rows - 1, 0) // BUCKET_ROWS).bit_length(), MAX_LEVEL)


def _bucket_expr(key: Sequence[str], level: int) -> str:
    return f"int(shiftright(xxhash64({', '.join(key)}) & {2**MAX_LEVEL - 1}, {MAX_LEVEL - level})) + {2**level - 1}"


def _parse_bucket_id(folder: str) -> int:
    return int(get_partition(folder).removeprefix(f"{KEY_BUCKET}=") or 0)


def level_of(folder: str) -> int:
    """Return the level of a folder's bucket, or 0 if the table is not bucketed."""
    return (_parse_bucket_id(folder) + 1).bit_length() - 1


def find_folders_to_compact(folders: Folders) -> Folders:
    """Return the folders of the lowest level with more than ``MAX_SEGMENTS`` segments, or an empty list.

    Segments on the same level are similar in size, so compaction never rewrites a large one just to merge a small one.
    """
    folders_by_level = defaultdict(list)
    for folder in sorted(folders, key=level_of):
        folders_by_level[level_of(folder)].append(folder)
    return next(
        (
            group
            for group in folders_by_level.values()
            if len(set(map(segment_of, group))) > MAX_SEGMENTS
        ),
        [],
    )


def repartition_by_bucket(rows: DataFrame, key: Sequence[str], level: int) -> DataFrame:
    """Add the bucket column for ``level`` and repartition so that each bucket is written as one file."""
    if not level:
        return derive_columns(rows, **{KEY_BUCKET: "0"}).coalesce(1)
    return derive_columns(rows, **{KEY_BUCKET: _bucket_expr(key, level)}).repartition(
        KEY_BUCKET
    )


def prune_folders(folders: Folders, keys: DataFrame, key: Sequence[str]) -> Folders:
    """Return the folders that may contain any of ``keys``. The key column types must match the stored types."""
    max_level = max(map(level_of, folders), default=0)
    if not max_level:
        return folders
    leaf_buckets = keys.selectExpr(_bucket_expr(key, max_level)).distinct().collect()
    candidate_buckets = {
        (bucket + 1 >> levels_up) - 1
        for (bucket,) in leaf_buckets
        for levels_up in range(max_level + 1)
    }
    return [
        folder for folder in folders if _parse_bucket_id(folder) in candidate_buckets
    ]
