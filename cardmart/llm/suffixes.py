"""A sparse suffix array, sampled by minimizers, that still finds every duplicate window.

A window is the first ``window`` bytes of a suffix. Its anchor is its minimizer: the leftmost
substring with the smallest hash among those about a third of its length. Equal windows have equal
anchors at the same offset (the shift) from their start, and about 35 consecutive 100-byte windows
share an anchor. A single record therefore represents all of them: the suffix that starts at the
anchor, stored with the surrounding bytes that those windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cardmart.llm.arrays import (
    hash_ngrams,
    mix64,
    generate_odd_constants,
    concat_ranges,
    find_run_starts,
    sliding_minima,
)
from cardmart.llm.multikey import byte_windows, multikey_quicksort

# The byte range from ``start`` to ``end`` within a block.
SPAN_DTYPE = np.dtype([("block", "<i8"), ("start", "<u4"), ("end", "<u4")])

_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_BITS = 20
MAX_WINDOW_LENGTH = 1 << 12


class Anchors(NamedTuple):
    """The anchors of a block: each one's position, the first and last window that select it, and its hash."""

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    fingerprint: np.ndarray

    def where(self, mask: np.ndarray) -> Anchors:
        """Return the anchors selected by ``mask``."""
        return Anchors(*(column[mask] for column in self))


@dataclass(frozen=True)
class Suffixes:
    """The record layout and per-task operations for windows of a fixed length."""

    window: int

    def __post_init__(self) -> None:
        if not 1 <= self.window <= MAX_WINDOW_LENGTH:
            raise ValueError(f"window must be between 1 and {MAX_WINDOW_LENGTH}")

    @property
    def anchor_bytes(self) -> int:
        """The anchor length in bytes."""
        return max(1, self.window // 3 - 1)

    @property
    def max_shift(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.window - self.anchor_bytes

    @property
    def dtype(self) -> np.dtype:
        """The record dtype: text around the anchor (zeroed outside its windows), shift range and corpus position.

        Numeric sort fields are big-endian and ``doc`` is the id with its sign bit flipped, so records
        with equal content sort by corpus position when compared as bytes. ``hot`` marks a skewed
        anchor with too many occurrences for one task.
        """
        content_fields = [
            ("text", "u1", (self.max_shift + self.window,)),
            ("least_shift", ">u2"),
            ("most_shift", ">u2"),
        ]
        return np.dtype(
            [
                *content_fields,
                ("doc", ">u8"),
                ("place", ">u4"),
                ("block", "<i8"),
                ("hot", "?"),
            ]
        )

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Anchors]:
        """Yield, in bounded batches, the anchors of all windows that do not cross a document boundary."""
        for batch_start in range(0, len(data) - self.window + 1, _WINDOW_BATCH_SIZE):
            hashes = hash_ngrams(
                data[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.window - 1],
                self.anchor_bytes,
            )
            packed_keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = sliding_minima(packed_keys, self.max_shift + 1)
            first = find_run_starts(minimizers)
            last = np.append(first[1:], len(minimizers)) - 1
            positions = (
                minimizers[first] & np.uint64((1 << _POSITION_BITS) - 1)
            ).astype(np.int64)
            doc = np.searchsorted(offsets, batch_start + positions, "right") - 1
            first = np.maximum(batch_start + first, offsets[doc])
            last = np.minimum(batch_start + last, offsets[doc + 1] - self.window)
            yield Anchors(
                batch_start + positions, first, last, hashes[positions]
            ).where(first <= last)

    def surroundings(self, data: np.ndarray) -> np.ndarray:
        """Return a sliding view of the context bytes that a record anchored at each position could need."""
        return sliding_window_view(
            np.pad(data, (self.max_shift, self.window)), self.max_shift + self.window
        )

    def records(
        self, anchors: Anchors, contexts: np.ndarray, doc_ids: np.ndarray, block: int
    ) -> np.ndarray:
        """Build one record per anchor, given each anchor's document id."""
        records = np.zeros(len(anchors.place), self.dtype)
        records["text"], records["place"], records["block"] = (
            contexts[anchors.place],
            anchors.place,
            block,
        )
        records["least_shift"], records["most_shift"] = (
            anchors.place - anchors.last,
            anchors.place - anchors.first,
        )
        records["doc"] = doc_ids.view(np.uint64) ^ np.uint64(1 << 63)
        return self._trimmed(records)

    def _trimmed(self, records: np.ndarray) -> np.ndarray:
        relative_offsets = np.arange(-self.max_shift, self.window, dtype=np.int16)
        min_shifts, max_shifts = (
            records[name].astype(np.int16)[:, None]
            for name in ("least_shift", "most_shift")
        )
        records["text"] *= (relative_offsets >= -max_shifts) & (
            relative_offsets < self.window - min_shifts
        )
        return records

    def single_windows(self, records: np.ndarray) -> np.ndarray:
        """Explode the records into one record per window."""
        min_shifts = records["least_shift"].astype(np.int64)
        counts = records["most_shift"] - min_shifts + 1
        exploded = np.repeat(records, counts)
        exploded["least_shift"] = exploded["most_shift"] = concat_ranges(
            min_shifts, counts
        )
        return self._trimmed(exploded)

    def sort_keys(self, records: np.ndarray) -> np.ndarray:
        """Return byte keys that sort records by anchor, and hot records also by content and position."""
        record_bytes = _to_byte_matrix(records)
        keys = np.hstack(
            [
                record_bytes[:, self.max_shift : self.window],
                record_bytes * records["hot"][:, None],
            ]
        )
        return np.frombuffer(keys.tobytes(), f"S{keys.shape[1]}")

    def lots(self, records: np.ndarray) -> np.ndarray:
        """Return a bucket hash shared by records that must be compared: of the anchor, or of a hot record's window."""
        text = records["text"]
        weights = generate_odd_constants(self.max_shift + self.window)
        hashes = text[:, self.max_shift : self.window] @ weights[: self.anchor_bytes]
        hashes[records["hot"]] = text[records["hot"]] @ weights
        return mix64(hashes)

    def _spans(
        self, records: np.ndarray, min_shifts: np.ndarray, max_shifts: np.ndarray
    ) -> np.ndarray:
        """Return the span covered by each record's windows in the shift range. They all overlap at the anchor."""
        spans = np.empty(len(records), SPAN_DTYPE)
        positions = records["place"].astype(np.int64)
        spans["block"], spans["start"], spans["end"] = (
            records["block"],
            positions - max_shifts,
            positions - min_shifts + self.window,
        )
        return spans

    def drop_copies(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate records by content. Return the first occurrences in corpus order and the duplicates' spans."""
        corpus_order = np.lexsort((records["place"], records["doc"]))
        content_bytes = self.dtype.fields["doc"][1]
        order, is_duplicate = multikey_quicksort(
            byte_windows(records.tobytes()),
            corpus_order * records.itemsize,
            content_bytes,
        )
        unique = records[corpus_order[np.sort(order[~is_duplicate])]]
        duplicates = records[corpus_order[order[is_duplicate]]]
        return unique, self._spans(
            duplicates, duplicates["least_shift"], duplicates["most_shift"]
        )

    def repeated_spans(self, records: np.ndarray) -> np.ndarray:
        """Return the spans covered by windows that duplicate an earlier window in these records."""
        records, duplicate_spans = self.drop_copies(records)
        digits = byte_windows(records.tobytes())
        anchor_offsets = np.arange(len(records)) * records.itemsize + self.max_shift
        anchor_order, same_anchor = multikey_quicksort(
            digits, anchor_offsets, self.anchor_bytes
        )
        group_ids = np.cumsum(~same_anchor)
        min_shifts, max_shifts = (
            records[name][anchor_order].astype(np.int64)
            for name in ("least_shift", "most_shift")
        )

        min_dup_shifts = np.full(len(records), self.max_shift)
        max_dup_shifts = np.full(len(records), -1)
        for shift in range(self.max_shift + 1):
            has_shift = (min_shifts <= shift) & (shift <= max_shifts)
            candidates = anchor_order[has_shift]
            order, is_duplicate = multikey_quicksort(
                digits,
                anchor_offsets[candidates] - shift,
                self.window,
                group_ids[has_shift],
            )
            dup_indices = candidates[order[is_duplicate]]
            min_dup_shifts[dup_indices], max_dup_shifts[dup_indices] = (
                np.minimum(min_dup_shifts[dup_indices], shift),
                shift,
            )
        has_duplicate = max_dup_shifts >= 0
        return np.concatenate(
            [
                duplicate_spans,
                self._spans(
                    records[has_duplicate],
                    min_dup_shifts[has_duplicate],
                    max_dup_shifts[has_duplicate],
                ),
            ]
        )


def _to_byte_matrix(records: np.ndarray) -> np.ndarray:
    return np.frombuffer(records.tobytes(), np.uint8).reshape(-1, records.itemsize)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping or adjacent spans of one block and return them sorted by start."""
    spans = spans[np.argsort(spans["start"])]
    running_max_end = np.maximum.accumulate(spans["end"])
    is_run_start = np.ones(len(spans), bool)
    is_run_start[1:] = spans["start"][1:] > running_max_end[:-1]
    merged = spans[is_run_start]
    merged["end"] = running_max_end[np.roll(is_run_start, -1)]
    return merged
