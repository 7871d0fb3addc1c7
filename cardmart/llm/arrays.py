"""Hashing and ragged-array helpers on NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble ``uint64`` values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def generate_odd_constants(count: int) -> np.ndarray:
    """Fixed pseudo-random odd numbers. Multiplying by one permutes the ``uint64`` values."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * np.uint64(GOLDEN_RATIO_64)
    ) | np.uint64(1)


def _doubling_steps(width: int) -> Iterator[tuple[int, int]]:
    """The steps that widen a window of one to ``width``: its width so far, and what is added."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield covered, step
        covered += step


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """A ``uint64`` hash of every run of ``width`` symbols. Its high bits are the well-spread ones."""
    hashes = symbols.astype(np.uint64, copy=False)
    for covered, step in _doubling_steps(width):
        hashes = (
            hashes[:-step] * np.uint64(pow(GOLDEN_RATIO_64, covered, 1 << 64))
            + hashes[step:]
        )
    return hashes * np.uint64(GOLDEN_RATIO_64)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every run of ``width`` values."""
    for _, step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def hash_spans(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A ``uint64`` hash of the symbols from each start to the next. Trailing zeros do not count."""
    size = len(symbols)
    powers = np.cumprod(np.broadcast_to(np.uint64(GOLDEN_RATIO_64), size))
    sums = np.add.reduceat(symbols * powers, starts)
    return mix64(
        sums
        * powers[size - 1 - starts]
        * np.uint64(pow(GOLDEN_RATIO_64, -size, 1 << 64))
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For pieces of these sizes laid end to end, the piece that each place belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start`` to ``start + size``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct integer in rising order, with the rising places at which it stands."""
    order = np.argsort(values, kind="stable")
    starts = find_run_starts(values[order])
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))
