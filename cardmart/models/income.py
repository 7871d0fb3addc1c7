"""Monthly income imputation from other customer attributes, so missing values need not default to 0."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from cardmart.functions.sql import derive_columns
from cardmart.models.features import (
    clip_expr,
    scaled_credit_score,
    build_feature_hasher,
)

# Day of birth is independent of income and keeps all of a person's dimension rows in the same split.
HOLDOUT_CONDITION = "coalesce(day(fecha_nacimiento) >= 25, false)"

_COHORT = clip_expr("(year(fecha_nacimiento) - 1975) / 10", -5, 5)
_NUMERIC_FEATURES = {
    "standing": scaled_credit_score(),
    "cohort": _COHORT,
    "cohort_squared": f"power({_COHORT}, 2)",
}
_CATEGORICAL_FEATURES = ("id_profesion", "id_estado_civil")


def impute_income(
    customers_df: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Predict income for every customer dimension row using ridge regression on log income.

    Rows matching ``holdout_condition`` are excluded from training so they can be used for evaluation.
    To limit the effect of data entry errors, labels and predictions are clipped to 1.5 interquartile
    ranges beyond the quartiles. Predictions are null only if there is no training data.
    """
    features_df = build_feature_hasher(
        _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
    ).transform(
        derive_columns(customers_df, held_out=holdout_condition, **_NUMERIC_FEATURES)
    )
    training_df = features_df.where("NOT held_out AND ingresos_mensuales > 0")
    passthrough_cols = ("id_cliente", "ingresos_mensuales", "held_out")
    # Rounded to two decimals, log income has only a few thousand distinct values, so exact quartiles are cheap.
    quartiles = training_df.selectExpr(
        "percentile(round(ln(ingresos_mensuales), 2), array(0.25, 0.75))"
    ).first()[0]
    if quartiles is None:
        return features_df.selectExpr(
            *passthrough_cols, "double(NULL) AS predicted_income"
        )
    iqr_margin = 1.5 * max(quartiles[1] - quartiles[0], 0.5)
    bounds = (quartiles[0] - iqr_margin, quartiles[1] + iqr_margin)
    regression = LinearRegression(solver="l-bfgs", regParam=0.01, maxIter=30, tol=1e-4)
    model = regression.fit(
        derive_columns(training_df, label=clip_expr("ln(ingresos_mensuales)", *bounds))
    )
    return model.transform(features_df).selectExpr(
        *passthrough_cols,
        f"exp({clip_expr('prediction', *bounds)}) AS predicted_income",
    )
