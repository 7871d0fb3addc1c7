"""Weakly supervised document quality classifier that needs no manual labels.

Heuristic labeling functions vote on every document (see ``heuristics``). Expectation-maximization (EM)
estimates the accuracy of each function from the corpus-wide count of each vote combination alone.
The resulting posterior probabilities are the soft labels for a linear model on hashed shape, word and
character features, which also scores documents on which the labeling functions abstain or disagree.

Training is distributed: each task fits one fold of the examples, and the fold weights are averaged.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from cardmart.functions.sql import aliased_columns
from cardmart.llm.arrays import find_run_starts
from cardmart.llm.corpus import is_valid_text
from cardmart.llm.distortions import distort_text
from cardmart.llm.heuristics import Features, SurfaceFeatures
from cardmart.llm.lexicon import Lexicon
from cardmart.llm.logistic import fit_logistic, logit, sigmoid
from cardmart.llm.tasks import (
    CHUNK_CHARACTERS,
    Columns,
    chunk_by_size,
    map_batches,
    map_texts,
    iter_rows,
    map_text_column,
)
from cardmart.scratch import materialize

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 5
_MAX_EM_STEPS = 500
# Data augmentation: add a distorted copy of every Nth example.
_DISTORTION_INTERVAL = 4
_FOLD_CHARACTERS = 3 << 20
# Lexical features are high-dimensional and only fit the residual of the form features, so they get few steps.
_LEXICAL_STEPS = 20


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each labeling function's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[str, float]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good) for each row of a vote matrix (+1, -1 or 0) with one column per labeling function."""
        return sigmoid(
            logit(self.good_share)
            + votes @ logit(np.array(list(self.accuracies.values())))
        )

    @classmethod
    def estimate(
        cls, labeler_names: Sequence[str], votes: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit the model with EM, given the distinct vote combinations and the document count of each."""
        model = cls(0.5, dict.fromkeys(labeler_names, _PRIOR_ACCURACY))
        p_good = model.posterior(votes)
        for _ in range(_MAX_EM_STEPS):
            n_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
                votes < 0
            )
            accuracies = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            model = cls(
                float((counts @ p_good + 1) / (counts.sum() + 2)),
                dict(zip(labeler_names, accuracies.tolist())),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model


@dataclass(frozen=True)
class QualityModel:
    """A linear model on ``2 ** feature_bits`` hashed features, with the lexicon and label model used to train it."""

    lexicon: Lexicon
    labels: LabelModel
    feature_bits: int
    weights: np.ndarray

    def scores(self, texts: Sequence[str]) -> Columns:
        """Score a batch of texts and return the scores as a single column."""
        surface = SurfaceFeatures(texts, self.lexicon)
        log_odds = logit(self.labels.good_share)
        for text_indices, hashes, values in (
            surface.form_features() + surface.lexical_features()
        ):
            log_odds += np.bincount(
                text_indices,
                values * self.weights[_to_feature_indices(hashes, self.feature_bits)],
                len(texts),
            )
        return [sigmoid(log_odds) * (surface.tokens.counts > 0)]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null, empty and blank texts score 0."""
        return map_text_column(text, self.scores, "score double")["score"]


def _to_feature_indices(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> 64 - bits).view(np.int64)


def _build_vote_matrix(surface: SurfaceFeatures) -> np.ndarray:
    return np.column_stack(list(surface.votes().values()))


def _compute_votes(lexicon: Lexicon, lots: list[int], texts: list[str]) -> Columns:
    return (
        lots,
        list(map(len, texts)),
        [row.tobytes() for row in _build_vote_matrix(SurfaceFeatures(texts, lexicon))],
    )


def _entries(
    feature_groups: list[Features], bits: int, row_offset: int
) -> Iterator[Features]:
    """Yield sparse (rows, columns, values) with duplicates summed. Assumes one value per text within a feature group."""
    for text_indices, hashes, values in feature_groups:
        keys = np.sort(text_indices << bits | _to_feature_indices(hashes, bits))
        starts = find_run_starts(keys)
        sums = values[starts] * np.diff(starts, append=len(keys))
        yield text_indices[starts] + row_offset, keys[starts] & (1 << bits) - 1, sums


def fit_scorer(
    texts: Sequence[str], lexicon: Lexicon, labels: LabelModel, bits: int
) -> np.ndarray:
    """Fit logistic regression weights to the texts' soft labels: form features first, then lexical features."""
    targets, form, lexical = [], [], []
    for chunk in chunk_by_size(texts, len, CHUNK_CHARACTERS):
        surface = SurfaceFeatures(chunk, lexicon)
        form += _entries(surface.form_features(), bits, len(targets))
        lexical += _entries(surface.lexical_features(), bits, len(targets))
        targets += labels.posterior(_build_vote_matrix(surface)).tolist()
    (rows, columns, values), lexical = (
        list(map(np.concatenate, zip(*entries))) for entries in (form, lexical)
    )
    targets = np.array(targets)
    prior = logit(labels.good_share)
    weights = fit_logistic(rows, columns, values, targets, 1 << bits, prior)
    form_logits = prior + np.bincount(rows, values * weights[columns], len(targets))
    return weights + fit_logistic(
        *lexical, targets, 1 << bits, form_logits, steps=_LEXICAL_STEPS
    )


def _fit_fold(
    lexicon: Lexicon, labels: LabelModel, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fit one fold and yield its nonzero weights, scaled by its example count for weighted averaging."""
    examples = sorted(iter_rows(batches))
    if examples:
        texts = [text for _, text in examples] + [
            distort_text(text, seed) for seed, text in examples[::_DISTORTION_INTERVAL]
        ]
        weights = fit_scorer(texts, lexicon, labels, bits)
        yield np.flatnonzero(weights), len(examples) * weights[weights != 0]


def fit_quality_model(
    docs: DataFrame, max_examples: int = 10_000, feature_bits: int = 16
) -> QualityModel:
    """Train a quality model using only the ``text`` column of a corpus.

    Args:
        max_examples: Maximum number of distinct texts used to train the scorer. The texts with the
            smallest hashes are sampled, and some are augmented with ``distortions``. The lexicon and
            the labeling function accuracies are always computed from all documents.
        feature_bits: Number of bits used for feature hashing.
    """
    texts = docs.select(is_valid_text("text").alias("text")).select(
        xxhash64("text").alias("lot"), "text"
    )
    lexicon = Lexicon.of(texts)
    labeler_names = list(SurfaceFeatures([""], lexicon).votes())
    votes_df = materialize(
        map_texts(
            texts,
            functools.partial(_compute_votes, lexicon),
            "lot long, size long, votes binary",
        )
    )
    # Safe to collect: there are at most 3 ** len(labeler_names) distinct vote combinations.
    vote_counts = votes_df.groupBy("votes").count().toArrow().sort_by("votes")
    votes = np.frombuffer(b"".join(vote_counts["votes"].to_pylist()), np.int8).reshape(
        -1, len(labeler_names)
    )
    labels = LabelModel.estimate(labeler_names, votes, vote_counts["count"].to_numpy())

    sample_df = (
        votes_df.select("lot", "size").distinct().orderBy("lot").limit(max_examples)
    )
    max_hash, count, total_chars = sample_df.agg(
        *aliased_columns(
            lot="max(lot)", count="count(*)", size="coalesce(sum(size), 0)"
        )
    ).first()
    examples_df = texts.where(col("lot") <= lit(max_hash)).dropDuplicates(["lot"])
    folds_df = examples_df.repartition(
        math.ceil(total_chars / _FOLD_CHARACTERS) or 1, "lot"
    )
    weights_df = map_batches(
        folds_df,
        functools.partial(_fit_fold, lexicon, labels, feature_bits),
        "at long, weight double",
    )
    indices, sums = (
        column.to_numpy()
        for column in weights_df.groupBy("at").sum("weight").toArrow().columns
    )
    return QualityModel(
        lexicon,
        labels,
        feature_bits,
        np.bincount(indices, sums, 1 << feature_bits) / max(count, 1),
    )


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and ``kept`` columns, training a model on ``docs`` if none is given.

    Rows are scored independently and without a shuffle, so duplicates and missing ids are allowed.
    Null, empty and blank texts are not kept; ``min_score`` is inclusive. Existing columns with either
    name are overwritten, and an empty input gives an empty result.
    """
    scored_df = docs.withColumn(
        "quality_score", (model or fit_quality_model(docs)).score("text")
    )
    return scored_df.withColumn("kept", col("quality_score") >= min_score)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify_quality`` would keep, preserving the input schema."""
    return docs.where((model or fit_quality_model(docs)).score("text") >= min_score)
