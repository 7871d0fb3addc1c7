"""Exact substring deduplication using a distributed suffix sort.

1. Texts are packed into blocks, and the anchored suffixes of each block are extracted (see ``suffixes``).
2. Anchors are counted with a shuffle of 8 bytes per anchor. A suffix with a unique anchor cannot repeat
   and is pruned; hashes are only used for pruning, and every match is verified on the bytes. A hot anchor
   would skew its bucket, so each of its windows becomes a separate suffix.
3. Splitters chosen from a sample range-partition the suffixes by their leading bytes, or for hot
   suffixes by all their bytes and their position. If the cap on splitters leaves the ranges too
   large, each range is further hash-partitioned.
4. Each bucket is sorted with multikey quicksort, and equal adjacent suffixes are duplicates. A splitter is
   the last suffix of its bucket and is replicated to the next one to find duplicates across the boundary.
5. The duplicate spans are shuffled back to their blocks, where they are merged and removed.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from cardmart.llm import blocks
from cardmart.llm.arrays import (
    mix64,
    sizes_to_offsets,
    group_indices_by_value,
    find_run_starts,
)
from cardmart.llm.corpus import select_valid_texts
from cardmart.llm.suffixes import SPAN_DTYPE, Suffixes, merge_spans
from cardmart.llm.tasks import (
    Columns,
    chunk_by_size,
    split_to_binary_array,
    concat_binary_values,
    map_batches,
    map_texts,
    iter_rows,
    get_shuffle_partitions,
)

# The splitters are computed on the driver and sent to every task, so their number is capped.
MAX_RANGES = 8192
SAMPLES_PER_RANGE = 32
# Ratio of a task's fingerprint capacity to its suffix capacity.
_FINGERPRINTS_PER_SUFFIX = 16
_SUFFIX_BATCH_SIZE = 1 << 16
# The low bits of a shuffled fingerprint hold a tag: its count in the request, and the hot flag in the reply.
_TAG_BITS = 16
_TAG_MASK = np.uint64((1 << _TAG_BITS) - 1)

_REPLY_SCHEMA = "shelf long, sender int, parcel binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _pack_block(doc_ids: list[int], texts: list[str]) -> Columns:
    encoded = [text.encode() for text in texts]
    return [doc_ids], [list(map(len, encoded))], [blocks.pack(b"".join(encoded))]


@dataclass(frozen=True)
class _AnchorFilter:
    """Request/reply shuffle that finds the repeated and hot anchors of each block group (``shelf``)."""

    suffixes: Suffixes
    shards: int
    hot_count: int

    def _fingerprints(self, rows: Iterator[tuple]) -> Iterator[np.ndarray]:
        for _, sizes, data in rows:
            anchor_batches = self.suffixes.anchors(
                blocks.unpack_all([data], np.uint8), sizes_to_offsets(sizes)
            )
            yield from (anchors.fingerprint & ~_TAG_MASK for anchors in anchor_batches)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each block group's distinct fingerprints, tagged with their counts and partitioned by shard."""
        for group_id, rows in itertools.groupby(
            iter_rows(batches), lambda row: row[0] // blocks.BLOCKS_PER_GROUP
        ):
            all_fingerprints = np.concatenate(
                [np.empty(0, np.uint64), *self._fingerprints(rows)]
            )
            fingerprints, counts = np.unique(all_fingerprints, return_counts=True)
            tagged = fingerprints | np.minimum(counts.astype(np.uint64), _TAG_MASK)
            by_shard = dict(
                group_indices_by_value(mix64(fingerprints) % np.uint64(self.shards))
            )
            yield list(by_shard), [group_id] * len(by_shard), [
                tagged[indices].tobytes() for indices in by_shard.values()
            ]

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Reply to each block group with its fingerprints that occur more than once in the corpus."""
        batches = list(batches)
        tagged = np.concatenate(
            [
                np.empty(0, np.uint64),
                *(
                    concat_binary_values(batch["parcel"], np.uint64)
                    for batch in batches
                ),
            ]
        )
        tagged.sort()
        starts = find_run_starts(tagged & ~_TAG_MASK)
        fingerprints = tagged[starts] & ~_TAG_MASK
        totals = np.add.reduceat(tagged & _TAG_MASK, starts)
        for batch in batches:
            requested = concat_binary_values(batch["parcel"], np.uint64) & ~_TAG_MASK
            counts = totals[np.searchsorted(fingerprints, requested)]
            bounds = sizes_to_offsets(counts > 1)[
                sizes_to_offsets(
                    pc.binary_length(batch["parcel"]).to_numpy() // requested.itemsize
                )
            ]
            yield batch["shelf"], batch["shard"], split_to_binary_array(
                (requested | (counts > self.hot_count))[counts > 1], bounds
            )

    def _repeating(self, block: dict, tagged: np.ndarray) -> Iterator[np.ndarray]:
        data = blocks.unpack_all([block["data"]], np.uint8)
        offsets = sizes_to_offsets(block["sizes"])
        contexts = self.suffixes.surroundings(data)
        doc_ids = np.array(block["doc_ids"], np.int64)
        for anchors in self.suffixes.anchors(data, offsets) if len(tagged) else ():
            fingerprints = anchors.fingerprint & ~_TAG_MASK
            tags = (
                tagged.take(np.searchsorted(tagged, fingerprints), mode="clip")
                ^ fingerprints
            )
            anchors = anchors.where(tags <= 1)
            anchor_doc_ids = doc_ids[
                np.searchsorted(offsets, anchors.place, "right") - 1
            ]
            records = self.suffixes.records(
                anchors, contexts, anchor_doc_ids, block["block"]
            )
            records["hot"] = tags[tags <= 1]
            yield records

    def _with_hot_ones_split(self, records: np.ndarray) -> Iterator[np.ndarray]:
        yield records[~records["hot"]]
        hot_records = records[records["hot"]]
        step = _SUFFIX_BATCH_SIZE // self.suffixes.window
        for start in range(0, len(hot_records), step):
            yield self.suffixes.single_windows(hot_records[start : start + step])

    def candidates(self, shelf: list[dict], replies: list[bytes]) -> Iterator[Columns]:
        """Yield one row of candidate suffixes for each block in a block group."""
        tagged = np.sort(np.frombuffer(b"".join(replies), np.uint64))
        return (self._block_candidates(block, tagged) for block in shelf)

    def _block_candidates(self, block: dict, tagged: np.ndarray) -> Columns:
        """Return one row with a block's locally deduplicated repeated-anchor suffixes and the duplicates' spans."""
        count = 0
        payloads = []
        local_spans = [np.empty(0, SPAN_DTYPE)]
        for chunk in chunk_by_size(
            self._repeating(block, tagged), len, _SUFFIX_BATCH_SIZE
        ):
            distinct, duplicate_spans = self.suffixes.drop_copies(
                np.concatenate(chunk, dtype=self.suffixes.dtype)
            )
            local_spans.append(merge_spans(duplicate_spans))
            for parts in chunk_by_size(
                self._with_hot_ones_split(distinct), len, _SUFFIX_BATCH_SIZE
            ):
                count += sum(map(len, parts))
                payloads.append(blocks.pack(b"".join(part.tobytes() for part in parts)))
        return (
            [block["block"]],
            [count],
            [payloads],
            [blocks.pack(np.concatenate(local_spans))],
        )


@dataclass(frozen=True)
class _SortBuckets:
    """Range partitioner for the sort. Range ``i`` holds keys up to splitter ``i`` and is hashed into ``ways`` buckets."""

    suffixes: Suffixes
    capacity: int
    splitters: np.ndarray
    ways: int

    @classmethod
    def choose(
        cls, candidates_df: DataFrame, suffixes: Suffixes, capacity: int
    ) -> _SortBuckets:
        """Choose balanced buckets: one per shuffle partition, or more to keep each near ``capacity`` suffixes."""
        count = candidates_df.agg(F.sum("count")).first()[0] or 1
        num_buckets = max(
            get_shuffle_partitions(candidates_df.sparkSession),
            math.ceil(count / capacity),
        )
        ways = math.ceil(num_buckets / MAX_RANGES)
        sample_rate = min(SAMPLES_PER_RANGE * num_buckets / ways / count, 1)

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for (payload,) in iter_rows(batches):
                records = blocks.unpack_all([payload], suffixes.dtype)
                is_sampled = (
                    np.random.default_rng(zlib.crc32(payload)).random(len(records))
                    < sample_rate
                )
                yield (suffixes.sort_keys(records[is_sampled]).tolist(),)

        sample = (
            map_batches(
                candidates_df.select(explode("parcels")), sample_keys, "key binary"
            )
            .toArrow()["key"]
            .sort()
        )
        ranks = np.unique(
            np.linspace(
                0,
                len(sample),
                math.ceil(num_buckets / ways),
                endpoint=False,
                dtype=np.int64,
            )
        )[1:]
        return cls(
            suffixes,
            capacity,
            np.unique(np.array(sample.take(ranks).to_pylist(), np.bytes_)),
            ways,
        )

    @property
    def count(self) -> int:
        """The number of buckets."""
        return (len(self.splitters) + 1) * self.ways

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Partition suffixes into per-bucket payloads. A hot suffix equal to a splitter goes to both adjacent ranges."""
        for (payload,) in iter_rows(batches):
            records = blocks.unpack_all([payload], self.suffixes.dtype)
            keys = self.suffixes.sort_keys(records)
            hot_indices = np.flatnonzero(records["hot"])
            range_ids = np.searchsorted(self.splitters, keys)
            boundary_indices = hot_indices[
                np.searchsorted(self.splitters, keys[hot_indices], "right")
                > range_ids[hot_indices]
            ]
            bucket_ids = range_ids * self.ways + (
                self.suffixes.lots(records) % np.uint64(self.ways)
            ).astype(np.int64)
            record_indices = np.append(np.arange(len(records)), boundary_indices)
            by_bucket = dict(
                group_indices_by_value(
                    np.append(bucket_ids, bucket_ids[boundary_indices] + self.ways)
                )
            )
            yield list(by_bucket), [
                blocks.pack(records[record_indices[indices]])
                for indices in by_bucket.values()
            ]

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield one bucket's duplicate spans, keyed by block group. Deduplicates incrementally to limit memory use."""
        buffered = np.empty(0, self.suffixes.dtype)
        payloads = (blocks.unpack(payload) for _, payload in iter_rows(batches))
        for chunk in chunk_by_size(
            payloads, len, 2 * self.capacity * buffered.itemsize
        ):
            buffered, duplicate_spans = self.suffixes.drop_copies(buffered)
            yield _route_spans(duplicate_spans)
            buffered = np.frombuffer(
                b"".join([buffered.tobytes(), *chunk]), buffered.dtype
            )
            chunk.clear()
        yield _route_spans(self.suffixes.repeated_spans(buffered))


def _route_spans(spans: np.ndarray) -> Columns:
    by_group = dict(group_indices_by_value(spans["block"] // blocks.BLOCKS_PER_GROUP))
    return (
        list(by_group),
        [0] * len(by_group),
        [blocks.pack(spans[indices]) for indices in by_group.values()],
    )


def _remove_block_spans(block: dict, spans: np.ndarray) -> Columns:
    """Clip a block's merged spans to each document, and return the removed spans and remaining bytes per document."""
    data = blocks.unpack(block["data"])
    offsets = sizes_to_offsets(block["sizes"])
    merged = merge_spans(spans[spans["block"] == block["block"]])
    first_indices = np.searchsorted(merged["end"], offsets[:-1], "right")
    end_indices = np.searchsorted(merged["start"], offsets[1:])
    merged, removed, remaining = merged[["start", "end"]].tolist(), [], []
    for (doc_start, doc_end), first, end in zip(
        itertools.pairwise(offsets.tolist()), first_indices, end_indices
    ):
        doc_spans = [
            (max(start, doc_start), min(stop, doc_end))
            for start, stop in merged[first:end]
            if doc_start < doc_end
        ]
        bounds = [doc_start, *itertools.chain.from_iterable(doc_spans), doc_end]
        removed.append(
            [(start - doc_start, stop - doc_start) for start, stop in doc_spans]
        )
        remaining.append(
            b"".join(data[start:stop] for start, stop in itertools.batched(bounds, 2))
        )
    return block["doc_ids"], block["sizes"], removed, remaining


def _remove_shard_spans(shelf: list[dict], replies: list[bytes]) -> Iterator[Columns]:
    spans = blocks.unpack_all(replies, SPAN_DTYPE)
    return (_remove_block_spans(block, spans) for block in shelf)


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 100,
    block_characters: int = 8 << 20,
    bucket_suffixes: int = 200_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings may overlap, never cross document boundaries, and are matched against the original input.

    Returns each document's ``doc_id``, its UTF-8 length ``n_bytes``, the maximal removed ``spans``
    (``start`` inclusive, ``end`` exclusive) and the ``kept`` bytes. A span can split a multibyte
    character, so decode ``kept`` with ``make_valid_utf8``. A null text has zero bytes, and a text
    shorter than ``min_bytes`` is unchanged. See ``corpus`` for the handling of ids and extra columns.

    Args:
        block_characters: Number of characters a task holds in memory at once. Does not affect the result.
        bucket_suffixes: Target number of suffixes sorted per task. Does not affect the result.
    """
    suffixes = Suffixes(min_bytes)
    schema = "doc_ids array<long>, sizes array<int>, data binary"
    blocks_df = blocks.store(
        map_texts(select_valid_texts(docs), _pack_block, schema, block_characters)
    )

    total_bytes = (
        blocks_df.select(explode("sizes").alias("size")).agg(F.sum("size")).first()[0]
        or 0
    )
    expected_anchors = 2 * total_bytes / (suffixes.max_shift + 2)
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_shards = max(
        num_partitions,
        math.ceil(expected_anchors / (bucket_suffixes * _FINGERPRINTS_PER_SUFFIX)),
    )
    anchor_filter = _AnchorFilter(
        suffixes,
        num_shards,
        hot_count=math.ceil(
            min(bucket_suffixes, expected_anchors / num_partitions) / 2
        ),
    )
    fingerprints_df = map_batches(
        blocks_df.select("block", "sizes", "data"),
        anchor_filter.send,
        "shard int, shelf long, parcel binary",
    )
    repeated_df = map_batches(
        fingerprints_df.repartitionById(anchor_filter.shards, "shard"),
        anchor_filter.answer,
        _REPLY_SCHEMA,
    )
    schema = "block long, count long, parcels array<binary>, copies binary"
    candidates_df = blocks.store(
        blocks.cogroup_with_replies(
            blocks_df,
            repeated_df.where("length(parcel) > 0"),
            anchor_filter.candidates,
            schema,
        )
    )

    buckets = _SortBuckets.choose(candidates_df, suffixes, bucket_suffixes)
    bucketed_df = map_batches(
        candidates_df.select(explode("parcels")),
        buckets.send,
        "bucket int, parcel binary",
    )
    spans_df = map_batches(
        bucketed_df.repartitionById(buckets.count, "bucket"),
        buckets.sort,
        _REPLY_SCHEMA,
    )
    local_spans_df = candidates_df.selectExpr(
        f"block DIV {blocks.BLOCKS_PER_GROUP} AS shelf",
        "0 AS sender",
        "copies AS parcel",
    )
    return blocks.cogroup_with_replies(
        blocks_df,
        spans_df.unionByName(local_spans_df),
        _remove_shard_spans,
        _RESULT_SCHEMA,
    )
