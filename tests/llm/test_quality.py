"""Test the label model on simulated votes, and the quality classifier against held-out labels."""

import math
import random

import numpy as np
import pytest

from cardmart.llm.heuristics import SurfaceFeatures
from cardmart.llm.logistic import fit_logistic, logit, sigmoid
from cardmart.llm.quality import LabelModel, classify_quality, fit_quality_model
from cardmart.llm.queries import document_quality, read_table
from tests.llm.corpora import index_by_id, generate_prose, table, words
from tests.support import get_data_folder


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(12)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.75, 1, -1)
    votes = np.where(
        rng.random((40_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((40_000, 5)) < 0.7)
    model = LabelModel.estimate("abcde", *np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies.values()] == pytest.approx(
        [0.75, *accuracies], abs=0.015
    )


def test_label_model_matches_reference_expectation_maximisation():
    rng = np.random.default_rng(3)
    votes = rng.choice([1, -1], (300, 1), p=[0.7, 0.3]) * rng.choice(
        [1, 0, -1], (300, 4), p=[0.6, 0.3, 0.1]
    )
    prior, accuracies = 0.5, [0.8] * 4

    def compute_likelihood(row, label):
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(row, accuracies)
            if vote
        )

    for _ in range(200):
        joint_probs = [
            (
                prior * compute_likelihood(row, 1),
                (1 - prior) * compute_likelihood(row, -1),
            )
            for row in votes.tolist()
        ]
        posteriors = [p_good / (p_good + p_bad) for p_good, p_bad in joint_probs]
        correct_probs = [
            [p if vote > 0 else 1 - p for vote, p in zip(column, posteriors) if vote]
            for column in votes.T.tolist()
        ]
        prior, accuracies = (sum(posteriors) + 1) / 302, [
            (sum(probs) + 4) / (len(probs) + 5) for probs in correct_probs
        ]
    model = LabelModel.estimate("abcd", *np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies.values()] == pytest.approx(
        [prior, *accuracies], abs=1e-6
    )


def test_sparse_logistic_fit_matches_dense_newton_method():
    rng = np.random.default_rng(4)
    dense = rng.random((200, 8)) * (rng.random((200, 8)) < 0.4)
    targets = rng.random(200)
    weights = np.zeros(8)
    for _ in range(20):
        predictions = sigmoid(0.3 + dense @ weights)
        hessian = dense.T * (
            predictions * (1 - predictions)
        ) @ dense / 200 + 1e-5 * np.eye(8)
        weights -= np.linalg.solve(
            hessian, dense.T @ (predictions - targets) / 200 + 1e-5 * weights
        )
    assert fit_logistic(
        *np.nonzero(dense), dense[dense > 0], targets, 8, 0.3
    ) == pytest.approx(weights, abs=1e-4)


def test_rejects_punctuated_gibberish_and_keyword_spam_unseen_in_training(spark):
    rng = random.Random(15)
    model = fit_quality_model(
        table(spark, [(i, generate_prose(rng, rng.randint(2, 40))) for i in range(400)])
    )

    def generate_sentences(make_word, count):
        return " ".join(
            " ".join(make_word() for _ in range(rng.randint(5, 14))).capitalize() + "."
            for _ in range(count)
        )

    keywords = "casino poker bonus jackpot slots bet win free spins roulette online best the and".split()
    word_generators = [
        lambda: "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(2, 9))),
        lambda: rng.choice(keywords),
    ]
    bad_texts = [
        generate_sentences(make_word, count)
        for make_word in word_generators
        for count in (8, 30, 300)
    ]
    good_texts = [
        *(generate_prose(rng, count) for count in (1, 8, 300)),
        "The harbour was quiet when we arrived, and only a few boats were still out. She knew every family by name.",
        "Вчера вечером мы пошли в парк, где дети играли в мяч. Было тепло, и никто не хотел возвращаться домой.",
    ]
    rows = sorted(
        classify_quality(
            table(spark, enumerate(bad_texts + good_texts)), model
        ).collect()
    )
    assert [row.kept for row in rows] == [False] * len(bad_texts) + [True] * len(
        good_texts
    )

    features = SurfaceFeatures(bad_texts + good_texts, model.lexicon)
    dense = np.zeros((len(rows), len(model.weights)))
    for doc_indices, hashes, values in (
        features.form_features() + features.lexical_features()
    ):
        np.add.at(dense, (doc_indices, hashes >> 64 - model.feature_bits), values)
    expected = sigmoid(logit(model.labels.good_share) + dense @ model.weights)
    assert [row.quality_score for row in rows] == pytest.approx(expected)


def test_predictions_match_held_out_labels(spark):
    data_dir = get_data_folder("sf0.01")
    predictions_df = document_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        predictions_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_rejects_junk_and_keeps_prose_of_any_length(spark):
    rng = random.Random(13)
    good_texts = [
        *(generate_prose(rng, rng.randint(1, 30)) for _ in range(150)),
        "Yes.",
        generate_prose(rng, 20_000),
    ]
    formatters = (
        " | ".join,
        "### ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: f"{tokens[0]} " * len(tokens),
    )
    junk_texts = [
        formatter(words(rng, rng.randint(20, 200)))
        for formatter in formatters
        for _ in range(8)
    ]
    bad_texts = [
        *junk_texts,
        generate_prose(rng, 300) + " buy" * 50_000,
        None,
        "",
        " \n",
    ]
    docs_df = table(spark, enumerate(good_texts + bad_texts))
    rows = index_by_id(
        classify_quality(docs_df, fit_quality_model(docs_df, max_examples=150))
    )
    assert {doc_id for doc_id, row in rows.items() if row.kept} == set(
        range(len(good_texts))
    )
    assert rows[len(rows) - 1].quality_score == 0


def test_handles_all_prose_or_all_junk_corpus(spark):
    rng = random.Random(14)
    assert (
        classify_quality(table(spark, [(i, generate_prose(rng, 5)) for i in range(5)]))
        .where("kept")
        .count()
        == 5
    )
    assert (
        classify_quality(table(spark, [(i, "$$$ " * 40) for i in range(5)]))
        .where("kept")
        .count()
        == 0
    )
