"""Order MinHash sketches and the edit similarity they are locality-sensitive to.

Implements Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the
edit distance" (Bioinformatics 2019), using word shingles in place of k-mers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cardmart.llm.alignment import is_within_distance
from cardmart.llm.arrays import hash_ngrams, mix64, generate_odd_constants

PARITY_WORDS = 16
_PARITY_BITS = 64 * PARITY_WORDS
_HASH_BATCH_SIZE = 1 << 20
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9


def _hash_with_occurrence_index(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    occurrence_index = np.empty(len(hashes), np.uint64)
    occurrence_index[order] = np.arange(len(order)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    return mix64(hashes + occurrence_index)


@dataclass(frozen=True)
class OrderMinHash:
    """When two texts count as near duplicates, and how hard such pairs are looked for.

    Their edit similarity, one less the edit distance of their words over the length of the longer, must
    reach the threshold. So must the share of each one's words that lie in a shingle of both, which
    keeps texts apart that only have boilerplate in common. With the defaults that allows a fifth of the
    words to change in one piece, or about a ninth one by one. Such a pair is missed about once in 50,
    and one with 7% of its words changed once in 20,000.

    Attributes:
        picks: The least shingles that make up one sketch, in the order of the text.
        sketches: Independent sketches per text. Texts that share any are compared.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 3
    sketches: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.picks, self.sketches) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be at least 1, and the threshold above 0 and at most 1."
            )

    @cached_property
    def _constants(self) -> list[np.ndarray]:
        """One hash permutation multiplier per sketch, and one weight per pick."""
        return np.split(
            generate_odd_constants(self.sketches + self.picks), [self.sketches]
        )

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the hash of each shingle, in order. A text shorter than a shingle forms a single shingle."""
        return hash_ngrams(words, min(self.shingle_words, len(words)))

    def labelled(self, words: np.ndarray) -> np.ndarray:
        """Hash each shingle together with its occurrence index, the number of times it appeared earlier."""
        return _hash_with_occurrence_index(self.shingles(words))

    def sketch(self, labelled_shingles: np.ndarray) -> np.ndarray:
        """Return one ``int64`` key per sketch of the labelled shingles, or an empty array if there are no shingles."""
        if not len(labelled_shingles):
            return np.empty(0, np.int64)
        permutations, weights = self._constants
        positions = np.empty(
            (self.sketches, min(self.picks, len(labelled_shingles))), np.int64
        )
        batch_size = max(1, _HASH_BATCH_SIZE // len(labelled_shingles))
        low_bits = labelled_shingles.astype(np.uint32)
        for start in range(0, self.sketches, batch_size):
            ranks = (
                permutations[start : start + batch_size, None].astype(np.uint32)
                * low_bits
            )
            for min_positions in positions[start : start + batch_size].T:
                min_positions[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), min_positions] = (1 << 32) - 1
        positions.sort(axis=1)
        return (
            labelled_shingles[positions] @ weights[: positions.shape[1]] + permutations
        ).view(np.int64)

    def _covered(self, words: np.ndarray, other_words: np.ndarray) -> bool:
        """Check whether enough of ``words`` are covered by shingles that also occur in ``other_words``."""
        shingles = self.shingles(words)
        other_shingles = np.sort(self.shingles(other_words))
        shared_positions = np.flatnonzero(
            other_shingles.take(np.searchsorted(other_shingles, shingles), mode="clip")
            == shingles
        )
        num_covered = np.minimum(
            np.diff(shared_positions, append=len(words)), self.shingle_words
        ).sum()
        return bool(num_covered >= (self.threshold - ROUNDING_TOLERANCE) * len(words))

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two word sequences reach the threshold on both shingle coverage and banded alignment."""
        max_edits = int(
            max(len(left), len(right)) * (1 - self.threshold + ROUNDING_TOLERANCE)
        )
        both_covered = self._covered(left, right) and self._covered(right, left)
        return both_covered and is_within_distance(
            left.tolist(), right.tolist(), max_edits
        )


def parity(words: np.ndarray) -> np.ndarray:
    """Return a parity bitmap, packed as ``int64`` values, in which each word occurrence flips one bit.

    The Hamming distance between two bitmaps is at most the number of word occurrences found in only one of the texts.
    """
    bit_indices = _hash_with_occurrence_index(hash_ngrams(words, 1)) % np.uint64(
        _PARITY_BITS
    )
    return np.packbits(
        np.bincount(bit_indices.astype(np.int64), minlength=_PARITY_BITS) & 1
    ).view(np.int64)
