"""Tests for the ML jobs: holdout accuracy and behaviour with insufficient training data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cardmart.functions.sql import derive_columns
from cardmart.inputs import Inputs
from cardmart.models import fraud_score, income
from cardmart.queries import dimensions, models
from cardmart.scratch import materialize
from tests.feeds import record, write_data_folder
from tests.support import assert_same_rows, get_data_folder


def area_under_roc(df: pd.DataFrame, score_column: str) -> float:
    df = df[df.es_fraude.isin([0, 1])]
    is_fraud = df.es_fraude == 1
    return (df[score_column].rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2) / (
        ~is_fraud
    ).sum()


def test_fraud_model_ranks_holdout_fraud_high_without_label_leakage(spark, tmp_path):
    df = materialize(
        Inputs.from_folder(spark, get_data_folder("sf0.01")).transactions(
            *fraud_score.ATTRIBUTES
        )
    )
    train_df = df.where("year(fecha_transaccion) < 2025")
    test_df = df.where("year(fecha_transaccion) >= 2025")
    scored = fraud_score.FraudModel.fit(train_df, str(tmp_path)).score(test_df)
    scores = scored.selectExpr(
        "es_fraude", "fraud_score", "double(monto_transaccion) AS amount"
    ).toPandas()
    auc = area_under_roc(scores, "fraud_score")
    assert scores.fraud_score.between(0, 1).all()
    assert auc > max(0.68, area_under_roc(scores, "amount"))
    assert fraud_score.compute_roc_auc(scored).first().area_under_roc == pytest.approx(
        auc, abs=0.002
    )

    flipped_label_scores = fraud_score.FraudModel.load(spark, str(tmp_path)).score(
        derive_columns(test_df, es_fraude="1 - es_fraude")
    )
    assert_same_rows(
        flipped_label_scores.select("id_registro", "fraud_score"),
        scored.select("id_registro", "fraud_score"),
    )


def test_fraud_model_scores_null_and_unseen_feature_values(spark, tmp_path):
    risky_fields = {"canal_transaccion": "web", "monto_transaccion": "9000000"}
    train_records = [record(es_fraude="1", **risky_fields), record(), record()] * 5
    null_fields = dict.fromkeys(fraud_score.ATTRIBUTES) | {
        "numero_tarjeta": "9",
        "categoria_comercio": "restaurante",
    }
    test_records = [
        record(**risky_fields),
        record(),
        record(**null_fields),
        record(canal_transaccion="telégrafo", monto_transaccion="-1"),
    ]
    folder = write_data_folder(
        tmp_path,
        test_records
        + [row | {"fecha_transaccion": "2024-12-31"} for row in train_records],
    )
    scores = [
        row.fraud_score
        for row in sorted(models.fraud_score_model(spark, folder).collect())
    ]
    assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)
    assert scores[0] > 0.5 > scores[1]


@pytest.mark.parametrize(
    ("earlier_flags", "score"), [([], 0), (["0", "2"], 0), (["1", "1"], 1)]
)
def test_fraud_score_falls_back_to_base_rate_without_both_classes(
    spark, tmp_path, earlier_flags, score
):
    records = [
        record(),
        *(
            record(fecha_transaccion="2024-01-01", es_fraude=flag)
            for flag in earlier_flags
        ),
    ]
    assert models.fraud_score_model(
        spark, write_data_folder(tmp_path, records)
    ).collect() == [(1, 0, score)]


def test_anomaly_scores_detect_fraud_without_labels(spark):
    ranked = (
        models.unlabelled_anomaly_scores(spark, get_data_folder("sf0.01"))
        .toPandas()
        .sort_values("rank")
    )
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    assert (
        np.isfinite(ranked.anomaly_score).all()
        and ranked.anomaly_score.is_monotonic_decreasing
    )
    assert area_under_roc(ranked, "anomaly_score") > 0.68


def test_location_outlier_ranks_first_with_place_as_main_reason(spark, tmp_path):
    records = [
        record(ciudad="cali", departamento="valle"),
        *[record(), record(ingresos_mensuales="0")] * 10,
    ]
    top_anomaly = (
        models.unlabelled_anomaly_scores(spark, write_data_folder(tmp_path, records))
        .where("rank = 1")
        .first()
    )
    assert (top_anomaly.id_registro, top_anomaly.main_reason) == (1, "place")


def test_segments_are_compact_and_cards_are_assigned_to_nearest_centroid(spark):
    cards = models.card_segments(spark, get_data_folder("sf0.01")).toPandas()
    features = [
        np.log(cards.tx_count),
        np.log1p(cards.avg_amount),
        cards.pos_share,
        cards.financed_share,
    ]
    points = np.column_stack(features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[cards.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cards.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(cards)), cards.segment].sum()
        <= 0.6 * (points**2).sum()
    )


def test_income_model_beats_median_baseline_without_holdout_leakage(spark):
    customers = dimensions.dim_customer(spark, get_data_folder("sf0.01"))
    predictions = income.impute_income(customers)
    members = derive_columns(
        predictions, income="double(ingresos_mensuales)"
    ).toPandas()
    assert (members.predicted_income > 0).all() and np.isfinite(
        members.predicted_income
    ).all()
    labelled = members[members.income > 0]
    holdout = labelled[labelled.held_out]
    train_median = labelled[~labelled.held_out].income.median()
    errors = [
        np.log(holdout.income / estimate).abs().mean()
        for estimate in (holdout.predicted_income, train_median)
    ]
    assert errors[0] < 0.9 * errors[1]

    perturbed = derive_columns(
        customers,
        ingresos_mensuales=f"if({income.HOLDOUT_CONDITION}, 1, ingresos_mensuales)",
    )
    assert_same_rows(
        income.impute_income(perturbed).drop("ingresos_mensuales"),
        predictions.drop("ingresos_mensuales"),
    )


def test_merchant_category_model_beats_majority_baseline_on_holdout(spark):
    merchants = (
        models.predict_merchant_category(spark, get_data_folder("sf0.01"))
        .where("known_id IS NOT NULL")
        .collect()
    )
    majority_class = Counter(
        row.known_id for row in merchants if not row.held_out
    ).most_common(1)[0][0]
    holdout = [row for row in merchants if row.held_out]
    accuracy_gain = np.mean(
        [
            (row.predicted_id == row.known_id) - (majority_class == row.known_id)
            for row in holdout
        ]
    )
    assert accuracy_gain >= 0.3


def test_merchant_label_is_most_frequent_catalog_category(spark, tmp_path):
    labels_by_merchant = {
        "Uno": ["restaurante", "RESTAURANTE", "supermercado"],
        "Par": ["restaurante", "supermercado", "x", "x"],
    }
    records = [
        record(nombre_comercio=name, categoria_comercio=label)
        for name in labels_by_merchant
        for label in labels_by_merchant[name]
    ]
    records += [
        record(nombre_comercio="🛒🛒🛒🛒🛒", categoria_comercio=None),
        record(nombre_comercio="n/a"),
    ]
    merchants = models.predict_merchant_category(
        spark, write_data_folder(tmp_path, records)
    )
    assert_same_rows(
        merchants,
        [("uno", 3, False, 3), ("par", 1, False, 1), ("🛒🛒🛒🛒🛒", None, True, 1)],
    )


def test_models_return_results_without_training_data(spark, tmp_path):
    folder = write_data_folder(tmp_path, [record(fecha_nacimiento="1990-05-30")])
    assert models.impute_income(spark, folder).collect() == [(1, 4000000, True, None)]
    assert models.predict_merchant_category(spark, folder).collect() == [
        ("ebano", 1, True, None)
    ]
    assert models.card_segments(spark, folder).collect() == [
        ("0000000000000001", 1, 100000, 1, 0, 0)
    ]


def test_models_handle_fewer_cards_than_segments_and_single_known_income(
    spark, tmp_path
):
    folder = write_data_folder(
        tmp_path,
        [record(), record(numero_tarjeta="2", cuotas="3", ingresos_mensuales=None)],
    )
    assert {row.segment for row in models.card_segments(spark, folder).collect()} == {
        0,
        1,
    }
    assert_same_rows(
        models.impute_income(spark, folder).select("predicted_income"),
        [[4000000], [4000000]],
    )
