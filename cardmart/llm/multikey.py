"""Multikey quicksort for fixed-length byte strings.

Implements Bentley and Sedgewick, "Fast algorithms for sorting and searching strings" (SODA 1997),
with eight-byte digits. All unsorted segments are partitioned in the same vectorised pass.
"""

from __future__ import annotations

import numpy as np

from cardmart.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_starts,
)

_DIGIT_BYTES = 8


def byte_windows(data: bytes) -> np.ndarray:
    """Return the overlapping eight-byte windows at every offset, as big-endian integers."""
    return np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=(1,))


def multikey_quicksort(
    digits: np.ndarray,
    starts: np.ndarray,
    length: int,
    groups: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes that begin at ``starts``. The sort is stable.

    Returns the indices into ``starts`` in sorted order, and a mask marking each position in that
    order whose string equals the previous one.

    Args:
        digits: The result of calling ``byte_windows`` on the data.
        groups: If given, each run of equal values is sorted independently.
    """
    order = np.arange(len(starts))
    is_duplicate = np.ones(len(starts), bool)
    segment_starts = find_run_starts(
        np.zeros(len(starts), bool) if groups is None else groups
    )
    sizes = np.diff(segment_starts, append=len(starts))
    depths = np.zeros(len(segment_starts), np.int64)
    rng = np.random.default_rng(0)
    while True:
        is_duplicate[segment_starts[sizes > 0]] = False
        pending = (sizes > 1) & (depths < length)
        if not pending.any():
            return order, is_duplicate
        segment_starts = segment_starts[pending]
        sizes = sizes[pending]
        depths = depths[pending]
        segment_ids = sizes_to_segment_ids(sizes)
        positions = concat_ranges(segment_starts, sizes)
        offsets = sizes_to_offsets(sizes)[:-1]
        string_ids = order[positions]
        excess_bits = (8 * np.maximum(depths + _DIGIT_BYTES - length, 0)).astype(
            np.uint64
        )
        digit = (
            digits[starts[string_ids] + depths[segment_ids]] >> excess_bits[segment_ids]
        )
        pivot = digit[offsets + rng.integers(sizes)][segment_ids]

        # Three-way partition into less, equal and greater; only the equal partition advances to the next digit.
        partition_ids = 3 * segment_ids + (digit >= pivot) + (digit > pivot)
        order[positions] = string_ids[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(segment_starts))
        segment_starts = (
            np.repeat(segment_starts - offsets, 3) + sizes_to_offsets(sizes)[:-1]
        )
        depths = (depths[:, None] + [0, _DIGIT_BYTES, 0]).ravel()
