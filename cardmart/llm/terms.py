"""Vectorized tokenization of texts into dictionary-encoded terms, kept as strings rather than hashed.

A term is a maximal run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are
lowercased, so the same text yields the same terms under every Unicode version.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardmart.llm.arrays import sizes_to_offsets

# Maps each byte to its lowercase form, or to zero if it is a term separator.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class Terms(NamedTuple):
    """The dictionary-encoded terms of a batch of texts.

    Attributes:
        spellings: The vocabulary of distinct terms.
        codes: The index into ``spellings`` of each term, concatenated across all texts.
        counts: The number of terms in each text.
    """

    spellings: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray


def split_terms(texts: Sequence[str]) -> Terms:
    """Tokenize each text into terms."""
    utf8_texts = [text.encode() for text in texts]
    data = np.frombuffer(
        b" ".join([b"", *utf8_texts, b""]).translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    is_term_byte = data > 0
    starts, ends = (
        np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]).reshape(-1, 2).T
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(data[is_term_byte]),
    ]
    dict_encoded = pa.Array.from_buffers(
        pa.string(), len(starts), buffers
    ).dictionary_encode()
    counts = np.diff(
        np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in utf8_texts])
        )
    )
    return Terms(dict_encoded.dictionary, dict_encoded.indices.to_numpy(), counts)
