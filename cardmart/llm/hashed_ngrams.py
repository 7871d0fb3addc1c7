"""Hash word n-grams into buckets by CRC-32 without building the n-gram strings.

CRC is linear: the CRC of ``a + b`` is the CRC of ``b`` XOR the CRC of ``a`` shifted through ``len(b)``
zero bytes. Each distinct word is therefore read only once, and an n-gram's checksum is derived from
that of its (n-1)-gram prefix with four table lookups.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardmart.llm.arrays import sizes_to_segment_ids
from cardmart.llm.terms import split_terms

# Capped because all bucket counts are collected to the driver and their gains are sent to every task.
MAX_BUCKETS = 1 << 22
# Longer words are rare, so they bypass the lookup tables and are rehashed for each n-gram they end.
_TABULATED_BYTES = 64


@functools.cache
def _build_crc_shift_tables() -> np.ndarray:
    """Build a shift table for each of the four checksum bytes, indexed by suffix length and byte value."""
    zero_paddings = [
        (bytes(length), zlib.crc32(bytes(length)))
        for length in range(_TABULATED_BYTES + 1)
    ]
    tables = (
        [
            zlib.crc32(padding, value << shift) ^ padding_crc
            for padding, padding_crc in zero_paddings
            for value in range(256)
        ]
        for shift in range(0, 32, 8)
    )
    return np.array(list(tables), np.uint32)


class _WordSuffixes:
    """Distinct words, each prefixed with a space so it can be appended to an n-gram."""

    def __init__(self, words: list[bytes]) -> None:
        self._texts = [b" " + word for word in words]
        self._checksums = np.fromiter(
            map(zlib.crc32, self._texts), np.uint32, len(words)
        )
        self._lengths = np.fromiter(map(len, self._texts), np.int64, len(words))

    def appended(self, checksums: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the checksum of each n-gram after appending the corresponding word in ``word_ids``."""
        lengths = self._lengths[word_ids]
        extended = self._checksums[word_ids]
        table_offsets = lengths << 8
        for byte_idx, table in enumerate(_build_crc_shift_tables()):
            extended ^= table.take(
                table_offsets + (checksums >> 8 * byte_idx & 0xFF), mode="clip"
            )
        for idx in np.flatnonzero(lengths > _TABULATED_BYTES).tolist():
            extended[idx] = zlib.crc32(self._texts[word_ids[idx]], int(checksums[idx]))
        return extended


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher for space-joined n-grams of 1 to ``max_words`` terms (see ``terms``), using CRC-32 modulo ``buckets``."""

    max_words: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"max_words must be at least 1, and buckets from 1 to {MAX_BUCKETS}."
            )

    def of(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n from 1, yield the concatenated n-gram bucket ids of all texts and the n-gram count per text."""
        vocabulary, word_ids, counts = split_terms(texts)
        words = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        text_indices = sizes_to_segment_ids(counts)
        suffixes = _WordSuffixes(words)
        checksums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))[word_ids]
        yield checksums % self.buckets, counts
        for offset in range(1, self.max_words):
            checksums = suffixes.appended(checksums[:-1], word_ids[offset:])
            yield checksums[
                text_indices[:-offset] == text_indices[offset:]
            ] % self.buckets, np.maximum(counts - offset, 0)
