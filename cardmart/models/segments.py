"""Segment cards by spending behaviour, for marketing and product offers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardmart.analytics.accounts import select_card_transactions
from cardmart.functions.aggregates import ratio, total
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.scratch import materialize

# Input columns required in addition to the core columns.
ATTRIBUTES = ("canal_transaccion", "cuotas")

_CLUSTERING_FEATURES = (
    "ln(tx_count)",
    "log1p(avg_amount)",
    "pos_share",
    "financed_share",
)


def segment_cards(transactions: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Return each card's spending profile and its k-means ``segment``, from 0 to ``k`` - 1.

    The features are transaction count, average amount, and the shares of in-store and financed
    purchases. Each is standardized to unit variance so that all four have equal weight.
    """
    profile_aggs = aliased_columns(
        tx_count="count(*)",
        avg_amount=ratio(total("abs(amount)"), "count(*)"),
        pos_share="count_if(canal_transaccion = 'POS') / count(*)",
        financed_share="count_if(cuotas > 1) / count(*)",
    )
    cards = materialize(
        select_card_transactions(transactions).groupBy("card").agg(*profile_aggs)
    )
    stat_exprs = (
        f"struct(avg({feature}), if(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
        for feature in _CLUSTERING_FEATURES
    )
    stats = cards.selectExpr(*stat_exprs).first()
    scaled_exprs = [
        f"({feature} - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in zip(_CLUSTERING_FEATURES, stats)
        if stddev
    ]
    if not scaled_exprs:
        return derive_columns(cards, segment="0")
    featurized = cards.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(scaled_exprs)})"))
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="segment").fit(
        featurized
    )
    return model.transform(featurized).drop("features")
