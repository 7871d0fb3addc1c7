"""Importance resampling (DSIR) to select the subset of a corpus that resembles a target dataset.

Follows Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling"
(NeurIPS 2023). The corpus and the target are each modeled as a bag of hashed n-grams. A document's
weight is its target-to-corpus log-likelihood ratio, computed as a sum of lookups in one array. Adding
Gumbel noise and taking the top k then samples documents in proportion to that likelihood ratio,
without replacement. The text is scanned twice and never shuffled; ranks come from ``regular_sort``.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardmart.functions.sql import derive_columns
from cardmart.llm.arrays import sizes_to_offsets
from cardmart.llm.corpus import (
    deduplicate_by_id,
    hint_no_broadcast,
    is_valid_text,
    select_valid_texts,
)
from cardmart.llm.hashed_ngrams import HashedNgrams
from cardmart.llm.regular_sort import compute_exact_ranks
from cardmart.llm.tasks import Columns, iter_text_chunks, map_batches, map_texts
from cardmart.scratch import materialize

DEFAULT_FEATURES = HashedNgrams()
# Logarithms are stored as fixed-point integers with this scale, so sums do not depend on summation order.
_SCALE = 1000
# Each distinct word in a chunk is processed in Python, so larger chunks amortize that cost better.
_CHUNK_CHARACTERS = 1 << 21


def _count_buckets(
    features: HashedNgrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = np.zeros(features.buckets, np.int64)
    for _, texts in iter_text_chunks(batches, _CHUNK_CHARACTERS):
        for buckets, _ in features.of(texts):
            counts += np.bincount(buckets, minlength=features.buckets)
    yield np.flatnonzero(counts), counts[counts > 0]


def bucket_counts(
    df: DataFrame, features: HashedNgrams = DEFAULT_FEATURES
) -> np.ndarray:
    """Count the features of the ``text`` column per hash bucket. Each task pre-aggregates to one row per bucket."""
    texts_df = df.select(lit(0), is_valid_text("text"))
    count_fn = functools.partial(_count_buckets, features)
    partial_counts_df = map_batches(texts_df, count_fn, "bucket long, count long")
    buckets, sums = partial_counts_df.groupBy("bucket").sum("count").toArrow().columns
    counts = np.zeros(features.buckets, np.int64)
    counts[buckets.to_numpy()] = sums.to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weight model. ``gains`` holds the target-to-corpus log probability ratio of each feature bucket."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        target: DataFrame,
        features: HashedNgrams = DEFAULT_FEATURES,
    ) -> ImportanceModel:
        """Fit the model on the ``text`` of every row in both DataFrames, with add-one smoothing."""
        corpus_counts, target_counts = (
            bucket_counts(df, features) + 1.0 for df in (corpus, target)
        )
        return cls(
            features,
            np.floor(
                _SCALE
                * np.log(
                    target_counts
                    * corpus_counts.sum()
                    / (corpus_counts * target_counts.sum())
                )
            ).astype(np.int64),
        )

    def _weigh(self, doc_ids: list[int], texts: list[str]) -> Columns:
        ngram_counts, weights = [], 0
        for buckets, counts in self.features.of(texts):
            ngram_counts.append(counts)
            weights += np.diff(
                sizes_to_offsets(self.gains[buckets])[sizes_to_offsets(counts)]
            )
        return doc_ids, ngram_counts[0], sum(ngram_counts), weights

    def weigh(self, texts: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the sum of its log ratios)."""
        input_df = texts.select(col("doc_id").cast("long"), is_valid_text("text"))
        schema = "doc_id long, n_words long, n_features long, weight long"
        return map_texts(input_df, self._weigh, schema, _CHUNK_CHARACTERS)


def _gumbel_noise(seed: int) -> str:
    """Build SQL for Gumbel noise that depends only on the seed and ``doc_id``, so task retries are deterministic."""
    uniform = f"(bigint(conv(left(sha2(concat('{seed:d}:', doc_id), 256), 8), 16, 10)) + 0.5D) / {1 << 32}D"
    return f"floor(-{_SCALE} * ln(-ln({uniform})))"


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
    features: HashedNgrams = DEFAULT_FEATURES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_features``, ``weight``, noisy ``score`` and ``rank`` in the sample.

    The rank is 1-based, breaks ties by the smaller id, and is null for documents that were not sampled.
    A null or empty text has no features and weight 0. An empty target is treated as uniform over the
    buckets. See ``corpus`` for the handling of ids, long texts, empty inputs and extra columns.

    Args:
        target: Examples of the desired distribution, in a ``text`` column. Rows are not deduplicated.
        share: Fraction to sample of the documents with at least ``min_words`` words. The size is rounded down.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    texts_df = select_valid_texts(docs)
    weights_df = ImportanceModel.fit(texts_df, target, features).weigh(texts_df)
    scored_df = materialize(
        derive_columns(weights_df, score=f"weight + {_gumbel_noise(seed)}")
    )
    eligible_df = scored_df.where(col("n_words") >= min_words)
    sample_size = math.floor(Fraction(str(share)) * eligible_df.count())
    sampled_df = compute_exact_ranks(eligible_df, "score", "doc_id").where(
        col("rank") <= sample_size
    )
    return scored_df.drop("n_words").join(
        hint_no_broadcast(sampled_df), "doc_id", "left"
    )


def get_sampled_documents(docs: DataFrame, resampled_df: DataFrame) -> DataFrame:
    """Return the documents selected by ``resample``, with all their columns plus ``rank``.

    Truncating at any rank gives a valid smaller sample. See ``corpus`` for the handling of ids, null
    texts, empty inputs and an existing ``rank`` column.
    """
    ranks_df = resampled_df.where(col("rank").isNotNull()).select("doc_id", "rank")
    return (
        deduplicate_by_id(docs).drop("rank").join(hint_no_broadcast(ranks_df), "doc_id")
    )
