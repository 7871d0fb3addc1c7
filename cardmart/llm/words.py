"""Vectorized character classification and word hashing for batches of texts, using NumPy."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Sequence

import numpy as np

from cardmart.llm.arrays import sizes_to_offsets, hash_spans

# Character classes. Values >= DIGIT are word characters, and values >= LOWER are letters.
SPACE, SYMBOL, PAUSE, STOP, DIGIT, MARK, LOWER, UPPER, UNSPACED = range(9)

# Prose punctuation: sentence terminators, and marks that occur within a sentence.
_SENTENCE_TERMINATORS = ".!?…。！？؟।"
_INNER_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡、，；：（）「」،"
# Code points of scripts written without spaces: Thai and Lao, kana, and Han ideographs.
_UNSPACED_RANGES = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)
# There are no letters or digits above this code point.
_MAX_CODE_POINT = 0x33500


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if category in ("Lu", "Lt"):
        return UPPER
    return (
        SPACE
        if char.isspace()
        else {"L": LOWER, "M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
    )


@functools.cache
def _build_char_class_table() -> np.ndarray:
    table = np.fromiter(
        (_classify_char(chr(code_point)) for code_point in range(_MAX_CODE_POINT + 1)),
        np.uint8,
    )
    table[[ord(char) for char in _SENTENCE_TERMINATORS]] = STOP
    table[[ord(char) for char in _INNER_PUNCTUATION]] = PAUSE
    for start, end in _UNSPACED_RANGES:
        script_classes = table[start:end]
        script_classes[script_classes == LOWER] = UNSPACED
    return table


def characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts, each padded with a space on both sides, and return code points, classes and text offsets."""
    code_points = np.frombuffer(f" {'  '.join(texts)} ".encode("utf-32-le"), "<u4")
    return (
        code_points,
        _build_char_class_table().take(code_points, mode="clip"),
        sizes_to_offsets([len(text) + 2 for text in texts]),
    )


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``uint64`` hash of every word, and the offsets of each text's words.

    A word is a case-folded run of letters, marks and digits. In scripts written without
    spaces, every letter starts a new word.
    """
    code_points, char_classes, offsets = characters([text.casefold() for text in texts])
    is_word_char = char_classes >= DIGIT
    starts = (
        np.flatnonzero(
            (is_word_char[1:] > is_word_char[:-1]) | (char_classes[1:] == UNSPACED)
        )
        + 1
    )
    return hash_spans(code_points * is_word_char, starts), np.searchsorted(
        starts, offsets
    )
