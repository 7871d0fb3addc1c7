"""Predict a merchant's category from its name, as a suggestion for records rejected for lacking one."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.operators.cleaning import add_match_keys
from cardmart.operators.lookups import resolve_catalog_keys
from cardmart.scratch import materialize
from cardmart.sources.catalogs import Catalogs

# Hold out about a fifth of the names from training to measure accuracy.
HOLDOUT_CONDITION = "pmod(length(comercio_key), 5) = 0"


def get_known_categories(feed: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Return each merchant's match key and most frequent catalog category (``known_id``), including rejected records."""
    label_counts = feed.groupBy("nombre_comercio", "categoria_comercio").count()
    resolved = add_match_keys(
        resolve_catalog_keys(label_counts, catalogs),
        {"comercio_key": "nombre_comercio"},
    )
    category_counts = (
        resolved.where("comercio_key IS NOT NULL")
        .groupBy("comercio_key", *aliased_columns(category="id_categoria_comercio"))
        .agg(*aliased_columns(votes="sum(count)"))
    )
    top_category_expr = (
        "max_by(category, struct(category IS NOT NULL, votes, -category))"
    )
    return category_counts.groupBy("comercio_key").agg(
        *aliased_columns(known_id=top_category_expr)
    )


def predict_categories(
    merchants: DataFrame, holdout_condition: str = HOLDOUT_CONDITION
) -> DataFrame:
    """Add ``held_out`` and ``predicted_id`` to the output of ``get_known_categories``.

    Uses naive Bayes on the tokenized merchant name. The prediction is null only if the training set is empty.
    """
    names = materialize(derive_columns(merchants, held_out=holdout_condition))
    is_training = "known_id IS NOT NULL AND NOT held_out"
    categories = (
        names.where(is_training)
        .selectExpr("sort_array(collect_set(known_id))")
        .first()[0]
    )
    if not categories:
        return derive_columns(names, predicted_id="bigint(NULL)")
    category_array = f"array({', '.join(f'{category}L' for category in categories)})"
    tokenized = derive_columns(
        names, words=r"regexp_extract_all(comercio_key, r'[\p{L}\p{N}]+', 0)"
    )
    featurized = HashingTF(
        inputCol="words", outputCol="features", numFeatures=2**15, binary=True
    ).transform(tokenized)
    training = derive_columns(
        featurized.where(is_training),
        label=f"array_position({category_array}, known_id) - 1",
    )
    predictions = NaiveBayes(smoothing=0.5).fit(training).transform(featurized)
    return predictions.selectExpr(
        *names.columns, f"{category_array}[int(prediction)] AS predicted_id"
    )
