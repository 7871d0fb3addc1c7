"""Feature engineering helpers shared by several models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from cardmart.functions.sql import aliased_columns

CARD_COLUMN = "numero_enmascarado"
LOG_AMOUNT = "log1p(abs(monto_transaccion))"


def clip_expr(value: str, low: float, high: float) -> str:
    """Return SQL that clips a value to the bounds, so data entry errors cannot dominate a fit. Nulls are preserved."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE double({value}) END"


def scaled_credit_score() -> str:
    """Return SQL for the credit score, centred on 650, divided by 100 and clipped."""
    return clip_expr("(score_crediticio - 650D) / 100", -5, 3)


def build_feature_hasher(
    numeric_cols: Iterable[str], categorical_cols: Iterable[str]
) -> FeatureHasher:
    """Build a hasher that outputs ``features``. Hashing needs no vocabulary, so it handles null and unseen values.

    Null numeric values are treated as 0, so numeric features should be centred on a typical value.
    """
    categorical_cols = list(categorical_cols)
    return FeatureHasher(
        inputCols=[*numeric_cols, *categorical_cols],
        categoricalCols=categorical_cols,
        numFeatures=2**12,
        outputCol="features",
    )


def build_card_profiles(transactions_df: DataFrame) -> DataFrame:
    """Aggregate ``card_uses``, ``uses_by_city`` (a map bounded by the city catalog) and ``usual_log_amount`` per card."""
    card_city_df = transactions_df.groupBy(CARD_COLUMN, "id_ciudad").agg(
        *aliased_columns(uses="count(*)", spent=f"sum({LOG_AMOUNT})")
    )
    return card_city_df.groupBy(CARD_COLUMN).agg(
        *aliased_columns(
            card_uses="sum(uses)",
            uses_by_city="map_from_entries(collect_list(struct(id_ciudad, uses)))",
            usual_log_amount="sum(spent) / sum(uses)",
        )
    )
