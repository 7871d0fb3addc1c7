"""Bit-parallel edit distances between integer sequences, computed one dynamic programming column at a time.

Columns are encoded as bit vectors, as in Myers, "A fast bit-vector algorithm for approximate string
matching based on dynamic programming" (JACM 1999). ``vp`` and ``vn`` hold the positive and negative
vertical deltas: the rows whose cost is one higher or one lower than that of the previous row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cardmart.llm.arrays import hash_ngrams

_INITIAL_BAND_WIDTH = 16
_MIN_STRIP_SIZE = 128


def _build_symbol_bitmasks(sequence: Sequence[int]) -> dict[int, int]:
    bitmasks: dict[int, int] = {}
    for i, symbol in enumerate(sequence):
        bitmasks[symbol] = bitmasks.get(symbol, 0) | 1 << i
    return bitmasks


def _advance_column(
    match_mask: int, vp: int, vn: int, row_mask: int, top_delta: int
) -> tuple[int, int]:
    """Compute the next column's vertical deltas from its symbol's match mask and the top row's horizontal delta."""
    match_mask |= vn
    diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask
    hp = (vn | ~(diagonal_zero | vp)) << 1 | top_delta
    return (
        (diagonal_zero & vp) << 1 | ~(diagonal_zero | hp)
    ) & row_mask, hp & diagonal_zero & row_mask


def banded_distance(source: Sequence[int], target: Sequence[int], band: int) -> int:
    """Return the cost of an alignment at least as good as any within ``band`` of the diagonal.

    The result equals the Levenshtein distance whenever that is at most ``band``. The band is widened
    to cover the length difference and processed in strips of columns.
    """
    if not source or not target:
        return len(source) + len(target)
    band = max(band, abs(len(source) - len(target)))
    strip_size = max(band, _MIN_STRIP_SIZE)
    top = bottom = top_cost = vp = vn = 0
    for start in range(0, len(target), strip_size):
        strip_symbols = target[start : start + strip_size]
        dropped_rows = max(0, start - band) - top
        next_bottom = min(len(source), start + strip_size + band)
        dropped_mask = (1 << dropped_rows) - 1
        top_cost += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip_symbols)
        )
        vp = (vp | (1 << next_bottom - top) - (1 << bottom - top)) >> dropped_rows
        vn = vn >> dropped_rows
        top = top + dropped_rows
        bottom = next_bottom
        bitmasks = _build_symbol_bitmasks(source[top:bottom])
        row_mask = (1 << bottom - top) - 1
        for symbol in strip_symbols:
            vp, vn = _advance_column(bitmasks.get(symbol, 0), vp, vn, row_mask, 1)
    return top_cost + vp.bit_count() - vn.bit_count()


def is_within_distance(
    source: Sequence[int], target: Sequence[int], max_edits: int
) -> bool:
    """Check whether the edit distance is at most ``max_edits``, trying narrow bands first."""
    if abs(len(source) - len(target)) > max_edits:
        return False
    band = _INITIAL_BAND_WIDTH
    while banded_distance(source, target, min(band, max_edits)) > max_edits:
        if band >= max_edits:
            return False
        band *= 16
    return True


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    bitmasks = _build_symbol_bitmasks(pattern)
    row_mask = (1 << len(pattern)) - 1
    min_distance, vp, vn = len(pattern), row_mask, 0
    for symbol in text:
        vp, vn = _advance_column(bitmasks.get(symbol, 0), vp, vn, row_mask, 0)
        min_distance = min(min_distance, vp.bit_count() - vn.bit_count())
    return min_distance


def bounded_substring_edit_distance(
    pattern: np.ndarray, text: np.ndarray, max_edits: int
) -> int | None:
    """Return ``substring_edit_distance`` if it is at most ``max_edits``, otherwise None.

    ``max_edits`` must be less than a third of the pattern length. An edit breaks at most two bigrams, so
    only windows sharing enough bigrams with the pattern can match. Overlapping candidate windows are
    merged, and only the resulting spans are aligned.
    """
    hits = np.flatnonzero(np.isin(hash_ngrams(text, 2), hash_ngrams(pattern, 2)))
    last_hits = hits[len(pattern) - 2 - 2 * max_edits :]
    window_size = len(pattern) + max_edits - 1
    candidates = np.flatnonzero(last_hits - hits[: len(last_hits)] < window_size)
    if not len(candidates):
        return None
    starts = np.maximum(last_hits[candidates] - window_size + 1, 0)
    ends = hits[candidates] + window_size + 1
    has_gap = starts[1:] > ends[:-1]
    merged_spans = zip(starts[np.append(True, has_gap)], ends[np.append(has_gap, True)])
    distance = min(
        substring_edit_distance(pattern.tolist(), text[start:end].tolist())
        for start, end in merged_spans
    )
    return distance if distance <= max_edits else None
