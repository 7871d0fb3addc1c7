"""Detect benchmark contamination in documents using approximate word-level matching.

The same rule applies to items of any length: a document contains an item if one of its spans is within
the allowed edit distance of the full item.

Items are embedded with random walks and indexed by sampled coordinates (see ``cgk``). Every item-sized
sliding window of a document is embedded the same way, and each item that shares a key with a window is
verified by exact edit distance. A prefilter skips windows that contain too few benchmark n-grams to
match any item; it introduces no false negatives.

Random walks diverge over long sequences, so long items are indexed in equal-sized chunks. In any leak,
at least one chunk is within its proportional edit budget. Documents that match a chunk are then
aligned with the full item.

Item keys are computed on the executors. They are broadcast for a small benchmark and shuffle-joined with
the window keys for a large one, so a single pass over the corpus handles any benchmark size.
"""

from __future__ import annotations

import functools
import hashlib
import logging
import math
from collections.abc import Collection, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftrightunsigned

from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.llm.alignment import (
    substring_edit_distance,
    bounded_substring_edit_distance,
)
from cardmart.llm.arrays import (
    hash_ngrams,
    generate_odd_constants,
    group_indices_by_value,
    concat_ranges,
    find_run_starts,
)
from cardmart.llm.cgk import CgkEmbeddings
from cardmart.llm.corpus import is_valid_text, select_valid_texts, exclude_documents
from cardmart.llm.tasks import Columns, chunk_by_size, map_batches, map_texts, iter_rows
from cardmart.llm.words import word_hashes
from cardmart.scratch import materialize

CHUNK_WORDS = 64
DEFAULT_MIN_WORDS = 5
# Keys get one extra coordinate for each threshold exceeded by the number of chunks of that length.
_CHUNK_COUNT_TIERS = (64, 512, 4096, 32_768)
# Join keys shared by more chunks than this are salted into tiles of about this size.
_TILE_PIECES = 256
_MAX_TABLE_BITS = 22
_WINDOW_BATCH_SIZE = 1 << 12
_CHUNKS_SCHEMA = "item_id long, item binary, n_words int, whole binary, length int, words binary, distinct_grams int"
_MATCHES_SCHEMA = "doc_id long, words binary, edits int, fills boolean"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Matching threshold and tuning parameters for leak detection.

    Attributes:
        edit_share: Fraction of an item's words, rounded down, that may be substituted, inserted or deleted.
        recall: Target recall for leaks at the maximum edit distance. Recall is higher for leaks with
            fewer edits, and verbatim leaks are always found.
        coordinates: Number of embedding coordinates per key. Large benchmarks get extra coordinates
            to limit the number of items that each window collides with.
        shard_bytes: Broadcast threshold. The index is broadcast only if neither its text size in bytes
            nor its key count exceeds this value. Does not affect the results.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    coordinates: int = 4
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.edit_share <= 0.3:
            raise ValueError("edit_share must be from 0 to 0.3")

    def edits(self, length: int) -> int:
        """Return the maximum number of edits allowed in ``length`` words."""
        return math.floor(round(self.edit_share * length, 6))

    def gram_width(self, length: int) -> int:
        """Return the largest n, up to three, for which at least one n-gram survives the allowed edits."""
        return min(3, length // (self.edits(length) + 1))


DEFAULT_SEARCH_CONFIG = LeakSearchConfig()


def _build_embeddings(
    length: int, max_extra_coordinates: int, search: LeakSearchConfig
) -> CgkEmbeddings:
    """Build CGK embeddings with as many extra coordinates as the target recall allows."""
    for extra in range(max_extra_coordinates, 0, -1):
        with suppress(ValueError):
            return CgkEmbeddings.for_recall(
                length, search.edits(length), search.coordinates + extra, search.recall
            )
    return CgkEmbeddings.for_recall(
        length, search.edits(length), search.coordinates, search.recall
    )


class _SearchPlan:
    """Search parameters for chunks of one length, given the chunk count and their minimum distinct n-gram count."""

    def __init__(
        self, length: int, pieces: int, distinct_grams: int, search: LeakSearchConfig
    ) -> None:
        self.length = length
        self.edits = search.edits(length)
        self.width = search.gram_width(length)
        self.walks = _build_embeddings(
            length, sum(pieces > threshold for threshold in _CHUNK_COUNT_TIERS), search
        )
        max_lost_grams = self.width * self.edits
        self.least_grams = length - self.width + 1 - max_lost_grams
        self.least_distinct_grams = distinct_grams - max_lost_grams

    def possible_starts(
        self, hit_positions: np.ndarray, grams: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of window start offsets followed by enough chunk n-grams, which occur at ``hit_positions``."""
        span = self.length + self.edits - self.width + 1
        last = hit_positions[self.least_grams - 1 :]
        first = hit_positions[: len(last)]
        is_dense = last - first < span
        if not is_dense.any():
            return
        ends = first[is_dense] + 1
        begins = np.maximum(last[is_dense] - span + 1, np.append(0, ends[:-1]))
        starts = concat_ranges(begins, ends - begins)
        hit_grams = np.zeros(len(grams) + span, np.uint64)
        hit_grams[hit_positions] = grams[hit_positions]
        for batch in np.array_split(starts, len(starts) // _WINDOW_BATCH_SIZE + 1):
            batch = batch[
                _count_distinct_per_row(hit_grams[batch[:, None] + np.arange(span)])
                >= self.least_distinct_grams
            ]
            if len(batch):
                yield batch


def _count_distinct_per_row(values: np.ndarray) -> np.ndarray:
    """Count the distinct nonzero values in each row."""
    return np.count_nonzero(
        np.diff(np.sort(values, axis=1), axis=1, prepend=np.uint64(0)), axis=1
    )


def _rows_to_columns(rows: Collection[tuple], count: int) -> Columns:
    return [[row[column] for row in rows] for column in range(count)]


class _HashedFlagTable:
    """Bounded-size table that maps each hash to a 64-bit mask. Hashes in the same bucket share a mask."""

    def __init__(self, rows: DataFrame, capacity: int) -> None:
        """Set bit ``flag`` in the bucket of each row's ``hash``."""
        bits = min(capacity.bit_length(), _MAX_TABLE_BITS)
        self.shift = 64 - bits
        self.cells = np.zeros(1 << bits, np.int64)
        by_bucket = rows.groupBy(shiftrightunsigned("hash", self.shift))
        buckets, flags = (
            by_bucket.agg(*aliased_columns(flags="bit_or(shiftleft(1L, flag))"))
            .toArrow()
            .columns
        )
        self.cells[buckets.to_numpy()] = flags.to_numpy()

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.cells[(hashes.view(np.uint64) >> self.shift).view(np.int64)]


@dataclass(frozen=True)
class _NgramPrefilter:
    """Window prefilter holding a search plan per chunk length and, per n-gram, the lengths of chunks containing it."""

    shapes: dict[int, _SearchPlan]
    lengths_by_gram: _HashedFlagTable

    def _starts(self, words: np.ndarray) -> Iterator[tuple[_SearchPlan, np.ndarray]]:
        for width in {plan.width for plan in self.shapes.values()}:
            grams = hash_ngrams(words, width)
            length_masks = self.lengths_by_gram[grams]
            hit_positions = np.flatnonzero(length_masks)
            length_masks = length_masks[hit_positions].view(np.uint64)
            for plan in (plan for plan in self.shapes.values() if plan.width == width):
                plan_hits = hit_positions[
                    length_masks & np.uint64(1 << plan.length - 1) > 0
                ]
                yield from (
                    (plan, starts) for starts in plan.possible_starts(plan_hits, grams)
                )

    def stretches(
        self, doc_ids: list[int], texts: list[str]
    ) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
        """Yield candidate spans as (document id, chunk length, context words, window keys)."""
        words, offsets = word_hashes(texts)
        for plan, starts in self._starts(words):
            length = plan.length
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            positions = starts[:, None] + np.arange(length)
            windows = words.take(positions, mode="clip") * (
                positions < offsets[doc_indices + 1, None]
            )
            if not plan.edits:
                # Deduplicate windows per document: very short items can occur many times, and one match is enough.
                unique_indices = np.sort(
                    np.unique(
                        windows @ generate_odd_constants(length)
                        + doc_indices.view(np.uint64),
                        return_index=True,
                    )[1]
                )
                starts = starts[unique_indices]
                doc_indices = doc_indices[unique_indices]
                windows = windows[unique_indices]
            keys = plan.walks.keys(windows).view(np.int64)
            # Adjacent windows collide with the same chunk, so group them into spans and search each span once.
            span_starts = starts - (starts - offsets[doc_indices]) % length
            run_starts = find_run_starts(span_starts)
            for doc_idx, span_start, span_keys in zip(
                doc_indices[run_starts],
                span_starts[run_starts],
                np.split(keys, run_starts[1:]),
            ):
                context = words[
                    max(span_start - length, offsets[doc_idx]) : min(
                        span_start + 3 * length, offsets[doc_idx + 1]
                    )
                ]
                span_keys = np.sort(span_keys, axis=None)
                yield doc_ids[doc_idx], length, context.tobytes(), span_keys[
                    find_run_starts(span_keys)
                ]


class _ChunkHashTable:
    """Key-to-chunk lookup table for all chunks of one length."""

    def __init__(self, pieces: pa.Table) -> None:
        self.pieces = pieces["words"].to_pylist()
        keys = pieces["keys"].combine_chunks().flatten().to_numpy()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.holders = (order // (len(keys) // len(pieces))).astype(np.int32)

    def collisions(self, keys: np.ndarray) -> list[bytes]:
        """Return the chunks indexed under any of the given keys."""
        low = np.searchsorted(self.keys, keys)
        chunk_indices = self.holders[
            concat_ranges(low, np.searchsorted(self.keys, keys, "right") - low)
        ]
        return [self.pieces[idx] for idx in set(chunk_indices.tolist())]


def _verified(
    shapes: dict[int, _SearchPlan], candidates: Iterable[tuple[int, bytes, bytes]]
) -> Columns:
    """Return ``_MATCHES_SCHEMA`` columns for candidates whose chunk matches its context within the edit budget."""
    matches = set()
    for doc_id, chunk, context in candidates:
        pattern, text = (
            np.frombuffer(words, np.uint64).tolist() for words in (chunk, context)
        )
        edits = substring_edit_distance(pattern, text)
        if edits <= shapes[len(pattern)].edits:
            matches.add((doc_id, chunk, edits, len(text) <= len(pattern)))
    return _rows_to_columns(matches, 4)


def _embed_chunks(
    shapes: dict[int, _SearchPlan], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each chunk's length and words, along with its n-gram hashes and one key per random walk."""
    for batch in chunk_by_size(iter_rows(batches), lambda _: 1, _WINDOW_BATCH_SIZE):
        for length, indices in group_indices_by_value(
            np.array([length for length, _ in batch])
        ):
            chunks = [batch[idx][1] for idx in indices]
            plan = shapes[length]
            words = np.frombuffer(b"".join(chunks), np.uint64).reshape(-1, length)
            grams = np.ascontiguousarray(hash_ngrams(words.T, plan.width).T)
            keys = plan.walks.keys(words)
            yield [length] * len(chunks), chunks, list(grams.view(np.int64)), list(
                keys.view(np.int64)
            )


def _match_by_broadcast(
    texts: DataFrame, pieces: DataFrame, sieve: _NgramPrefilter
) -> DataFrame:
    """Find chunk matches using an index small enough to send to every task."""
    collected = pieces.select("length", "words", "keys").toArrow()
    tables = {
        length: _ChunkHashTable(collected.take(indices))
        for length, indices in group_indices_by_value(collected["length"].to_numpy())
    }

    def match_batch(doc_ids: list[int], texts: list[str]) -> Columns:
        candidates = (
            (doc_id, chunk, context)
            for doc_id, length, context, keys in sieve.stretches(doc_ids, texts)
            for chunk in tables[length].collisions(keys)
        )
        return _verified(sieve.shapes, candidates)

    return map_texts(texts, match_batch, _MATCHES_SCHEMA)


def _skew_join_on_key(window_keys: DataFrame, chunk_keys: DataFrame) -> DataFrame:
    """Join on ``length`` and ``key``, salting hot keys so that no single task processes all their pairs."""
    join_keys = ["length", "key"]
    tile_counts = chunk_keys.groupBy(join_keys).agg(
        *aliased_columns(tiles=f"ceil(count(*) / {_TILE_PIECES})")
    )
    hot_keys = materialize(tile_counts.where("tiles > 1"))
    replicated_windows = derive_columns(
        window_keys.join(hot_keys, join_keys, "left"),
        tile="explode(sequence(0L, coalesce(tiles, 1) - 1))",
    )
    salted_chunks = derive_columns(
        chunk_keys.join(hot_keys, join_keys, "left"),
        tile="pmod(xxhash64(piece), coalesce(tiles, 1))",
    )
    return replicated_windows.drop("tiles").join(
        salted_chunks.drop("tiles"), [*join_keys, "tile"]
    )


def _match_by_shuffle_join(
    texts: DataFrame, pieces: DataFrame, sieve: _NgramPrefilter
) -> DataFrame:
    """Find matches for any number of chunks. Keys that cannot match are filtered out before the shuffle."""
    chunk_keys = pieces.selectExpr(
        "piece", "length", "explode(array_distinct(keys)) AS key"
    )
    plans = sieve.shapes
    key_filter = _HashedFlagTable(
        chunk_keys.selectExpr("key AS hash", "int(key & 63) AS flag"),
        chunk_keys.count(),
    )

    def extract_spans(doc_ids: list[int], texts: list[str]) -> Columns:
        rows = (
            (*row, keys[key_filter[keys] >> (keys & 63) & 1 > 0])
            for *row, keys in sieve.stretches(doc_ids, texts)
        )
        return _rows_to_columns([row for row in rows if len(row[-1])], 4)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _verified(plans, batch)
            for batch in chunk_by_size(
                iter_rows(batches), lambda _: 1, _WINDOW_BATCH_SIZE
            )
        )

    spans = map_texts(
        texts, extract_spans, "doc_id long, length int, around binary, keys array<long>"
    )
    spans = materialize(spans.withColumn("stretch", monotonically_increasing_id()))
    collisions = _skew_join_on_key(
        spans.selectExpr("stretch", "length", "explode(keys) AS key"), chunk_keys
    )
    candidates = (
        collisions.select("stretch", "piece")
        .distinct()
        .join(pieces.select("piece", "words"), "piece")
    )
    return map_batches(
        candidates.join(spans, "stretch").select("doc_id", "words", "around"),
        verify,
        _MATCHES_SCHEMA,
    )


def _pieces(search: LeakSearchConfig, item_ids: list, texts: list[str]) -> Columns:
    """Split each item into one or more ``_CHUNKS_SCHEMA`` rows. The first of several stores the item in ``whole``."""
    words, offsets = word_hashes(texts)
    rows = []
    for item_id, item_words in zip(item_ids, np.split(words, offsets[1:-1])):
        digest = hashlib.blake2b(item_words.tobytes(), digest_size=16).digest()
        for idx, chunk in enumerate(
            np.array_split(item_words, math.ceil(len(item_words) / CHUNK_WORDS) or 1)
        ):
            full_item = (
                item_words.tobytes()
                if idx == 0 and len(chunk) < len(item_words)
                else None
            )
            grams = set(hash_ngrams(chunk, search.gram_width(len(chunk))).tolist())
            rows.append(
                (
                    item_id,
                    digest,
                    len(item_words),
                    full_item,
                    len(chunk),
                    chunk.tobytes(),
                    len(grams),
                )
            )
    return _rows_to_columns(rows, 7)


def _find_chunk_matches(
    texts: DataFrame, pieces: DataFrame, search: LeakSearchConfig, text_bytes: int
) -> DataFrame:
    """Return ``_MATCHES_SCHEMA`` rows for all chunks, by broadcast for small benchmarks and by shuffle join otherwise."""
    length_stats = (
        pieces.groupBy("length")
        .agg(*aliased_columns(pieces="count(*)", grams="min(distinct_grams)"))
        .collect()
    )
    if num_empty_items := sum(row.pieces for row in length_stats if not row.length):
        log.warning(
            "%d benchmark items hold no word and are not searched for.", num_empty_items
        )
    plans = {
        row.length: _SearchPlan(*row, search) for row in length_stats if row.length
    }
    if not plans:
        return texts.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    distinct_chunks = pieces.where("length > 0").select("length", "words").distinct()
    schema = "length int, words binary, grams array<long>, keys array<long>"
    embedded = map_batches(
        distinct_chunks, functools.partial(_embed_chunks, plans), schema
    )
    embedded = materialize(embedded.withColumn("piece", monotonically_increasing_id()))
    grams = embedded.selectExpr("explode(grams) AS hash", "length - 1 AS flag")
    prefilter = _NgramPrefilter(
        plans,
        _HashedFlagTable(
            grams, 16 * sum(row.length * row.pieces for row in length_stats)
        ),
    )
    num_keys = sum(
        row.pieces * plans[row.length].walks.repetitions
        for row in length_stats
        if row.length
    )
    return (
        _match_by_broadcast
        if max(text_bytes, num_keys) <= search.shard_bytes
        else _match_by_shuffle_join
    )(texts, embedded, prefilter)


def _align_full_items(
    search: LeakSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    hash_words = functools.lru_cache(1)(lambda text: word_hashes([text])[0])
    for batch in batches:
        matches = []
        for doc_id, item_id, full_item, text in iter_rows([batch]):
            item_words = np.frombuffer(full_item, np.uint64)
            doc_words = hash_words(text)
            if (
                edits := bounded_substring_edit_distance(
                    item_words, doc_words, search.edits(len(item_words))
                )
            ) is not None:
                matches.append(
                    (
                        doc_id,
                        item_id,
                        edits,
                        len(item_words),
                        len(doc_words) <= len(item_words),
                    )
                )
        yield _rows_to_columns(matches, 5)


def _find_long_item_leaks(
    chunk_matches: DataFrame,
    texts: DataFrame,
    pieces: DataFrame,
    search: LeakSearchConfig,
) -> DataFrame:
    """Find leaks of multi-chunk items by aligning each with the documents that match any of its chunks."""
    full_items = pieces.where("whole IS NOT NULL").select("item", "item_id", "whole")
    pairs = materialize(
        chunk_matches.select("doc_id", "item").distinct().join(full_items, "item")
    )
    candidates = texts.join(pairs, "doc_id").select(
        "doc_id", "item_id", "whole", "text"
    )
    schema = "doc_id long, item_id long, edits int, n_words int, fills boolean"
    return materialize(
        map_batches(candidates, functools.partial(_align_full_items, search), schema)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair where the document contains the full item, with minimum word ``edits``.

    ``n_words`` is the item's length, and ``fills`` is true if the document has no more words than the item.
    Case, punctuation and whitespace are ignored. Texts without words never match, and the number of
    such items is logged as a warning. Items without an id are reported with a null id, and duplicate
    items count once. See ``corpus`` for how document ids and extra columns are handled.

    Args:
        benchmark: DataFrame with an integer ``item_id`` and a ``text`` of any length.
    """
    texts = select_valid_texts(docs)
    items = benchmark.select(
        col("item_id").cast("long"), is_valid_text("text").alias("text")
    ).distinct()
    chunks = materialize(
        map_texts(items, functools.partial(_pieces, search), _CHUNKS_SCHEMA)
    )
    text_bytes = items.selectExpr("sum(octet_length(text))").first()[0]
    chunk_items = chunks.selectExpr(
        "words", "item", "item_id", "n_words", "length < n_words AS partial"
    ).distinct()
    matches = materialize(
        _find_chunk_matches(texts, chunks, search, text_bytes)
        .join(chunk_items, "words")
        .drop("words")
    )
    leaks = matches.where("NOT partial").drop("item", "partial")
    if not matches.where("partial").isEmpty():
        leaks = leaks.unionByName(
            _find_long_item_leaks(matches.where("partial"), texts, chunks, search)
        )
    aggregations = aliased_columns(
        edits="min(edits)", n_words="max(n_words)", fills="any(fills)"
    )
    return leaks.groupBy("doc_id", "item_id").agg(*aggregations)


def _contamination_condition(min_words: int) -> str:
    return f"n_words >= {min_words:d} OR fills"


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
    min_words: int = DEFAULT_MIN_WORDS,
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its ``leaks``, an array of (item_id, edits) structs.

    Args:
        min_words: Minimum item length for contamination, since shorter items occur in ordinary text by chance.
            They still appear in ``leaks`` but only flag documents no longer than the item. Use 1 to flag every leak.
    """
    aggregations = aliased_columns(
        harmful=f"any({_contamination_condition(min_words)})",
        leaks="sort_array(collect_list(struct(item_id, edits)))",
    )
    leaks_by_doc = (
        find_leaks(docs, benchmark, search).groupBy("doc_id").agg(*aggregations)
    )
    joined = (
        docs.select(col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .join(leaks_by_doc, "doc_id", "left")
    )
    return joined.selectExpr(
        "doc_id", "harmful IS TRUE AS contaminated", "coalesce(leaks, array()) AS leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
    min_words: int = DEFAULT_MIN_WORDS,
) -> DataFrame:
    """Return the documents that ``flag_contaminated`` considers clean, preserving all columns."""
    return exclude_documents(
        docs,
        find_leaks(docs, benchmark, search).where(_contamination_condition(min_words)),
    )
