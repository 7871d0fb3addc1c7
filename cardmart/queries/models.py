"""Machine learning queries for scoring, segmentation and prediction."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart import scratch
from cardmart.inputs import Inputs
from cardmart.models import anomalies, fraud_score, income, merchant_category, segments
from cardmart.queries.dimensions import dim_customer
from cardmart.sources.parquet import write_table

log = logging.getLogger(__name__)

SCORING_START_DATE = date(2025, 1, 1)


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    scoring_start_date: date = SCORING_START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a fraud model on transactions before ``scoring_start_date`` and score those on or after it.

    The model and its ROC AUC on the scoring period are saved to ``output_dir``, which must be a new
    directory. Defaults to a scratch directory.
    """
    transactions_df = Inputs.from_folder(spark, data_dir).transactions(
        *fraud_score.ATTRIBUTES
    )
    transactions_df = scratch.materialize(
        transactions_df.drop("comercio_key", "fecha_lote")
    )
    model_dir = output_dir or scratch.new_temp_path(spark, "fraud-model")
    model = fraud_score.FraudModel.fit(
        transactions_df.where(f"fecha_transaccion < DATE '{scoring_start_date}'"),
        model_dir,
    )
    predictions_df = model.score(
        transactions_df.where(f"fecha_transaccion >= DATE '{scoring_start_date}'")
    )
    scores_df = write_table(
        predictions_df.select("id_registro", "es_fraude", "fraud_score"),
        model_dir,
        "scores",
    )
    metrics_df = write_table(
        fraud_score.compute_roc_auc(scores_df), model_dir, "quality"
    )
    log.info("Ranking quality of the fraud model: %s", metrics_df.first().asDict())
    return scores_df


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all transactions by anomaly score to detect unflagged fraud."""
    return anomalies.compute_anomaly_scores(
        Inputs.from_folder(spark, data_dir).transactions(*anomalies.ATTRIBUTES)
    )


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into five segments by spending behavior."""
    return segments.segment_cards(
        Inputs.from_folder(spark, data_dir).transactions(*segments.ATTRIBUTES)
    )


def impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer dimension member's income from profession, marital status, age and credit score."""
    return income.impute_income(dim_customer(spark, data_dir))


def predict_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant name's most frequent category and the category predicted from its tokens."""
    inputs = Inputs.from_folder(spark, data_dir)
    return merchant_category.predict_categories(
        merchant_category.get_known_categories(inputs.feed, inputs.catalogs)
    )
