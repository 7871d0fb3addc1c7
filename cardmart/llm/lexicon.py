"""Identify the frequent words and character trigrams of a corpus from hash-bucketed counts over all documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardmart.llm.arrays import sizes_to_offsets
from cardmart.llm.tasks import CHUNK_CHARACTERS, Columns, iter_text_chunks, map_batches
from cardmart.llm.tokens import Tokens

_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Common words occur in more than _COMMON_SHARE of documents. Familiar trigrams are the most frequent ones that
# together cover _FAMILIAR_SHARE of all occurrences. Both are ratios, so neither depends on corpus size.
_COMMON_SHARE = 0.03
_FAMILIAR_SHARE = 0.97


def _to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _BUCKET_BITS).view(np.int64)


def _count_bucket_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count a partition's document frequency per word bucket, occurrences per trigram bucket, and total documents."""
    counts = np.zeros(2 * _NUM_BUCKETS + 1, np.int64)
    for _, texts in iter_text_chunks(batches, CHUNK_CHARACTERS):
        tokens = Tokens(texts)
        np.add.at(counts, _to_buckets(tokens.distinct(tokens.words)[1]), 1)
        np.add.at(counts[_NUM_BUCKETS:], _to_buckets(tokens.trigrams[0]), 1)
        counts[-1] += len(texts)
    yield np.flatnonzero(counts), counts[counts > 0]


@dataclass(frozen=True)
class Lexicon:
    """Boolean masks over hash buckets that flag common words and familiar (high-frequency) trigrams."""

    common: np.ndarray
    familiar: np.ndarray

    @classmethod
    def of(cls, texts_df: DataFrame) -> Lexicon:
        """Build a lexicon from all rows of a DataFrame with a key column and a text column."""
        buckets, bucket_totals = (
            map_batches(texts_df, _count_bucket_frequencies, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
            .columns
        )
        counts = np.bincount(
            buckets.to_numpy(), bucket_totals.to_numpy(), 2 * _NUM_BUCKETS + 1
        )
        word_doc_freqs, trigram_counts, (num_docs,) = np.split(
            counts, [_NUM_BUCKETS, -1]
        )
        counts_desc = np.sort(trigram_counts)[::-1]
        min_count = counts_desc[
            np.searchsorted(np.cumsum(counts_desc), _FAMILIAR_SHARE * counts_desc.sum())
        ]
        return cls(
            word_doc_freqs > _COMMON_SHARE * num_docs, trigram_counts >= min_count
        )

    def common_share(self, tokens: Tokens) -> np.ndarray:
        """Return the fraction of each text's tokens that are common words."""
        return tokens.share(self.common[_to_buckets(tokens.words)])

    def strange_share(self, tokens: Tokens) -> np.ndarray:
        """Return the fraction of each text's trigrams that are rare in the corpus (not in ``familiar``)."""
        trigrams, counts = tokens.trigrams
        rare_indices = np.flatnonzero(~self.familiar[_to_buckets(trigrams)])
        return np.diff(
            np.searchsorted(rare_indices, sizes_to_offsets(counts))
        ) / np.maximum(counts, 1)
