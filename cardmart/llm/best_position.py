"""Top-k retrieval by weighted sum over impact-ordered posting lists, with early termination.

Implements Akbarinia, Pacitti and Valduriez, "Best position algorithms for top-k queries" (VLDB 2007).
Each document read from one list is looked up in all the others, and its position in each is marked
as seen. A list's best position is the end of its contiguous prefix of seen positions. The scan resumes
right after it, so no position is read twice, and the impacts there give a tighter upper bound on the
scores of unseen documents than the impacts at the last positions read.
"""

from __future__ import annotations

import numpy as np

from cardmart.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

# Positions read from each list in the first pass. The stride doubles on every pass.
_INITIAL_STRIDE = 4
# Maximum (list, document) pairs looked up per batch. Bounds memory usage for long queries.
MAX_LOOKUPS = 1 << 18


class TopK:
    """The top ``k`` documents so far, ordered by descending score with ties broken by ascending id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.doc_ids = np.empty(0, np.int64)
        self.scores = np.empty(0, np.int64)

    @property
    def bar(self) -> int:
        """The minimum score needed to enter the top k. A tie with the k-th document can win on a smaller id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k. Each document must be offered at most once."""
        meets_threshold = scores >= self.bar
        if meets_threshold.any():
            doc_ids = np.append(self.doc_ids, doc_ids[meets_threshold])
            scores = np.append(self.scores, scores[meets_threshold])
            top_indices = np.lexsort((doc_ids, -scores))[: self.k]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


class ImpactLists:
    """Concatenated posting lists sorted by descending impact, with an index of each document's positions.

    Args:
        doc_ids: The id of the document in each slot.
        sizes: The length of each list.
        slots: The document slots of all lists, concatenated and ascending within each list.
        impacts: The score contribution of each posting, in ``[0, 2 ** 32)``.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        slots: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        list_prefixes = sizes_to_segment_ids(sizes) << 32
        impact_order = np.argsort(list_prefixes - impacts, kind="stable")
        self._doc_ids = doc_ids
        self._offsets = sizes_to_offsets(sizes)
        self._entries = list_prefixes + slots
        self._slots = slots[impact_order]
        self._impacts = impacts[impact_order]
        self._positions = np.empty_like(impact_order)
        self._positions[impact_order] = np.arange(len(impact_order))

    def _look_up(
        self, list_ids: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each (list, document) pair, return whether the list contains the document and, if so, its position."""
        lookup_keys = (list_ids[:, None] << 32) + slots
        indices = np.searchsorted(self._entries, lookup_keys)
        return self._entries.take(
            indices, mode="clip"
        ) == lookup_keys, self._positions.take(indices, mode="clip")

    def search(self, list_ids: np.ndarray, weights: np.ndarray, top_k: TopK) -> int:
        """Update ``top_k`` with every document whose weighted impacts can qualify; return the number scored."""
        seen_buffer = bytearray(len(self._slots))
        seen = np.frombuffer(seen_buffer, bool)
        num_scored = 0
        stride = _INITIAL_STRIDE
        # Each cursor points just past its list's best position. Exhausted lists contain no unseen documents.
        cursors, ends = self._offsets[list_ids], self._offsets[list_ids + 1]
        while weights @ self._impacts[cursors] >= top_k.bar:
            scan_positions = concat_ranges(cursors, np.minimum(stride, ends - cursors))
            slots = np.unique(self._slots[scan_positions[~seen[scan_positions]]])
            for slot_batch in np.array_split(
                slots, 1 + len(list_ids) * len(slots) // MAX_LOOKUPS
            ):
                is_present, positions = self._look_up(list_ids, slot_batch)
                seen[positions[is_present]] = True
                top_k.offer(
                    self._doc_ids[slot_batch],
                    weights @ (self._impacts[positions] * is_present),
                )
            cursors = np.array(
                [
                    seen_buffer.find(0, *span)
                    for span in zip(cursors.tolist(), ends.tolist())
                ]
            )
            list_ids, weights, ends, cursors = (
                values[cursors >= 0] for values in (list_ids, weights, ends, cursors)
            )
            num_scored = num_scored + len(slots)
            stride = 2 * stride
        return num_scored
