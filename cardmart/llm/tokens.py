"""Vectorized whitespace tokenization, with token shape, word and letter features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from cardmart.llm.arrays import (
    hash_ngrams,
    sizes_to_segment_ids,
    find_run_starts,
    hash_spans,
)
from cardmart.llm.words import DIGIT, MARK, SPACE, characters

_KEY_BITS = 40
# In the Latin alphabet, lowercase and uppercase letters differ only in this bit.
_CASE_BIT = 0x20
# 1 marks an ASCII consonant, 2 an ASCII vowel and 4 any non-ASCII character.
_LETTER_CLASSES = np.array(
    [char.isalpha() << (char.lower() in "aeiouy") for char in map(chr, range(128))]
    + [4],
    np.uint8,
)


class Tokens:
    """The tokens of a batch of texts. Every array attribute except ``counts`` has one entry per token."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points, char_classes, offsets = self._characters = characters(texts)
        is_token_char = char_classes != SPACE
        starts, ends = (
            np.flatnonzero(is_token_char[1:] != is_token_char[:-1]).reshape(-1, 2).T + 1
        )
        self.counts = np.diff(np.searchsorted(starts, offsets))
        self.owners = sizes_to_segment_ids(self.counts)
        self.lengths = ends - starts
        self.hashes = hash_spans(code_points * is_token_char, starts)
        self.kinds = np.bitwise_or.reduceat(np.uint16(1) << char_classes, starts)
        self.first = char_classes[starts]
        self.next_to_last = char_classes[ends - 2]
        self.last = char_classes[ends - 1]
        self._starts, self._openers = starts, find_run_starts(self.owners)
        self.repeated = self.hashes == self.before(self.hashes)

    @cached_property
    def words(self) -> np.ndarray:
        """The hash of each token, ignoring case and trailing punctuation."""
        code_points, char_classes, _ = self._characters
        return hash_spans(
            (code_points | _CASE_BIT) * (char_classes >= DIGIT), self._starts
        )

    @cached_property
    def trigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the within-word trigram centred on each letter, and the letter count of each text."""
        code_points, char_classes, offsets = self._characters
        is_letter = char_classes >= MARK
        counts = np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)
        return (
            hash_ngrams((code_points | _CASE_BIT) * is_letter, 3)[is_letter[1:-1]],
            counts,
        )

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """Two masks: ASCII-only tokens that contain a letter, and the subset of those with no vowel."""
        letter_flags = np.bitwise_or.reduceat(
            _LETTER_CLASSES.take(self._characters[0], mode="clip"), self._starts
        )
        return (letter_flags > 0) & (letter_flags < 4), letter_flags == 1

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token within each text, using zero for the first token."""
        shifted = np.roll(values, 1)
        shifted[self._openers] = 0
        return shifted

    def having(self, *char_classes: int) -> np.ndarray:
        """Return a mask of the tokens that contain a character of any of the given classes."""
        return self.kinds & sum(1 << char_class for char_class in char_classes) > 0

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's tokens selected by ``mask``."""
        return np.bincount(self.owners[mask], minlength=len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def distinct(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, high hash bits and count of each distinct (text, token hash) pair."""
        keys = np.sort(
            self.owners << _KEY_BITS | (hashes >> 64 - _KEY_BITS).view(np.int64)
        )
        starts = find_run_starts(keys)
        return (
            self.owners[starts],
            keys[starts].view(np.uint64) << 64 - _KEY_BITS,
            np.diff(starts, append=len(keys)),
        )

    def variety(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct hash count and highest hash frequency, both divided by its token count."""
        text_indices, _, frequencies = self.distinct(hashes)
        max_frequencies = np.zeros(len(self.counts), np.int64)
        token_counts = np.maximum(self.counts, 1)
        np.maximum.at(max_frequencies, text_indices, frequencies)
        return (
            np.bincount(text_indices, minlength=len(token_counts)) / token_counts,
            max_frequencies / token_counts,
        )
