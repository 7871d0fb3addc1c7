"""A fraud probability model trained on labelled historical transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from cardmart.functions.aggregates import FRAUD_COUNT, ratio
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.models.features import (
    CARD_COLUMN,
    LOG_AMOUNT,
    build_card_profiles,
    clip_expr,
    scaled_credit_score,
    build_feature_hasher,
)

# Input columns required in addition to the core columns. The status is excluded because it leaks the label.
ATTRIBUTES = ("canal_transaccion", "fecha_emision", "score_crediticio")

_CATEGORICAL_FEATURES = ("canal_transaccion", "id_categoria_comercio")


def _add_features(
    transactions_df: DataFrame, profiles_df: DataFrame, *, in_habits: bool
) -> DataFrame:
    """Add ``features``. Set ``in_habits`` if the profiles include these rows, to use leave-one-out counts."""
    self_count = int(in_habits)
    numeric_features = {
        "size": clip_expr(f"{LOG_AMOUNT} - 11", -5, 5),
        "is_refund": "double(monto_transaccion <= 0)",
        "is_new_card": "double(datediff(fecha_transaccion, fecha_emision) < 365)",
        "standing": scaled_credit_score(),
        "is_unknown_card": f"double(coalesce(card_uses, 0) <= {self_count})",
        "city_share": ratio(
            f"coalesce(uses_by_city[id_ciudad], 0) - {self_count}",
            f"card_uses - {self_count}",
        ),
    }
    return build_feature_hasher(numeric_features, _CATEGORICAL_FEATURES).transform(
        derive_columns(
            transactions_df.join(profiles_df, CARD_COLUMN, "left"), **numeric_features
        )
    )


@dataclass(frozen=True)
class FraudModel:
    """A logistic regression on amount, channel, merchant category, card age, credit score and location history.

    Attributes:
        habits: Per-card profiles of usage by city during the training period.
        fraud_share: The fraud rate in the training data.
        classifier: None if the training data lacked either class; every score is then ``fraud_share``.
    """

    habits: DataFrame
    fraud_share: float
    classifier: LogisticRegressionModel | None

    @classmethod
    def fit(cls, history_df: DataFrame, model_dir: str) -> FraudModel:
        """Train on the rows labelled 0 or 1 in a materialized table, and save the model to a new directory."""
        labelled_df = history_df.where("es_fraude IN (0, 1)")
        profiles_df = build_card_profiles(labelled_df)
        profiles_df.write.parquet(f"{model_dir}/habits")
        profiles_df = history_df.sparkSession.read.schema(profiles_df.schema).parquet(
            f"{model_dir}/habits"
        )
        labelled_df.selectExpr(
            "coalesce(avg(es_fraude), 0) AS fraud_share"
        ).write.parquet(f"{model_dir}/training")
        fraud_share = cls._read_fraud_share(history_df.sparkSession, model_dir)
        if not 0 < fraud_share < 1:
            return cls(profiles_df, fraud_share, None)
        regression = LogisticRegression(
            labelCol="es_fraude", regParam=1e-3, maxIter=30, tol=1e-4
        )
        classifier = regression.fit(
            _add_features(labelled_df, profiles_df, in_habits=True)
        )
        classifier.save(f"{model_dir}/classifier")
        return cls(profiles_df, fraud_share, classifier)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FraudModel:
        """Load a model saved by ``fit``, for scoring later batches."""
        fraud_share = cls._read_fraud_share(spark, model_dir)
        classifier = (
            LogisticRegressionModel.load(f"{model_dir}/classifier")
            if 0 < fraud_share < 1
            else None
        )
        return cls(spark.read.parquet(f"{model_dir}/habits"), fraud_share, classifier)

    @staticmethod
    def _read_fraud_share(spark: SparkSession, model_dir: str) -> float:
        return (
            spark.read.schema("fraud_share double")
            .parquet(f"{model_dir}/training")
            .first()
            .fraud_share
        )

    def score(self, transactions_df: DataFrame) -> DataFrame:
        """Add ``fraud_score``, a non-null probability that does not depend on the row's label."""
        if self.classifier is None:
            return derive_columns(transactions_df, fraud_score=f"{self.fraud_share}D")
        predictions_df = self.classifier.transform(
            _add_features(transactions_df, self.habits, in_habits=False)
        )
        return predictions_df.select(
            *transactions_df.columns,
            vector_to_array("probability")[1].alias("fraud_score"),
        )


def compute_roc_auc(
    scored_df: DataFrame, score_col: str = "fraud_score", decimals: int = 4
) -> DataFrame:
    """Return one row with a score's ROC AUC over the rows labelled 0 or 1, and the count of each class.

    Scores are rounded to ``decimals`` places, so the AUC is computed from a small histogram.
    """
    bins = scored_df.groupBy(*aliased_columns(level=f"round({score_col}, {decimals})"))
    counts_df = bins.agg(
        *aliased_columns(frauds=FRAUD_COUNT, legit="count_if(es_fraude = 0)")
    )
    cumulative_df = derive_columns(
        counts_df, below="sum(legit) OVER (ORDER BY level) - legit / 2"
    )
    auc_expr = ratio("sum(frauds * below)", "double(sum(frauds)) * sum(legit)")
    return cumulative_df.select(
        *aliased_columns(
            fraud_count="sum(frauds)", legit_count="sum(legit)", area_under_roc=auc_expr
        )
    )
