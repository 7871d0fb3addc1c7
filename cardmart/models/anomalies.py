"""Unsupervised anomaly scores for transactions, computed without the fraud label."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardmart.functions.sql import derive_columns, aliased_columns, project
from cardmart.functions.text import coalesce_unknown
from cardmart.models.features import CARD_COLUMN, LOG_AMOUNT, build_card_profiles
from cardmart.operators.numbering import number_rows
from cardmart.operators.summaries import join_summary
from cardmart.scratch import materialize

# Input columns required in addition to the core columns.
ATTRIBUTES = ("canal_transaccion", "ingresos_mensuales")

_CATEGORY_COLUMN = "id_categoria_comercio"


def _upper_tail_surprisal(value: str, mean: str, stddev: str) -> str:
    """Return SQL for the negative log of a value's logistic upper-tail probability. Nulls are treated as the mean."""
    return f"log1p(exp(least(1.8 * coalesce(try_divide({value} - {mean}, {stddev}), 0), 20)))"


# The three amount-based signals are correlated, so each gets a third of the weight of the other signals.
_SURPRISAL_EXPRS = {
    "place": "ln(card_uses / uses_by_city[id_ciudad])",
    "channel": "ln(category_rows / channel_rows)",
    "amount": f"{_upper_tail_surprisal('log_amount', 'mean_amount', 'amount_spread')} / 3",
    "card": f"{_upper_tail_surprisal('log_amount', 'usual_log_amount', 'amount_spread')} / 3",
    "customer": f"{_upper_tail_surprisal('burden', 'mean_burden', 'burden_spread')} / 3",
}


def compute_anomaly_scores(transactions_df: DataFrame) -> DataFrame:
    """Rank all transactions by the sum of five surprisal scores, each roughly a negative log probability.

    ``place`` measures how rare the city is for the card, and ``channel`` how rare the channel is for the
    merchant category. ``amount``, ``card`` and ``customer`` measure how high the amount is relative to
    the category, the card and the cardholder's income. ``main_reason`` names the largest score. The fraud
    label is only passed through, so that analysts can start with top-ranked transactions not yet flagged.
    """
    log_amount_to_income = f"{LOG_AMOUNT} - ln(ingresos_mensuales)"
    channel = coalesce_unknown("canal_transaccion")
    passthrough_cols = [
        "id_registro",
        "es_fraude",
        CARD_COLUMN,
        _CATEGORY_COLUMN,
        "id_ciudad",
        "monto_transaccion",
    ]
    features_df = materialize(
        project(
            transactions_df,
            passthrough_cols,
            log_amount=LOG_AMOUNT,
            burden=log_amount_to_income,
            channel=channel,
        )
    )
    category_stats_df = features_df.groupBy(_CATEGORY_COLUMN).agg(
        *aliased_columns(
            category_rows="count(*)",
            mean_amount="avg(log_amount)",
            amount_spread="stddev_pop(log_amount)",
            mean_burden="avg(burden)",
            burden_spread="stddev_pop(burden)",
        )
    )
    channel_counts_df = features_df.groupBy(_CATEGORY_COLUMN, "channel").agg(
        *aliased_columns(channel_rows="count(*)")
    )
    baselines_df = materialize(
        join_summary(channel_counts_df, category_stats_df, _CATEGORY_COLUMN)
    )
    enriched_df = join_summary(
        features_df.join(baselines_df, [_CATEGORY_COLUMN, "channel"]),
        build_card_profiles(features_df),
        CARD_COLUMN,
    )
    signal_exprs = {f"{name}_surprise": expr for name, expr in _SURPRISAL_EXPRS.items()}
    surprisals_df = project(enriched_df, ["id_registro", "es_fraude"], **signal_exprs)
    reason_structs = ", ".join(
        f"struct({name}_surprise AS surprise, '{name}' AS reason)"
        for name in _SURPRISAL_EXPRS
    )
    score_expr = " + ".join(f"{name}_surprise" for name in _SURPRISAL_EXPRS)
    scored_df = derive_columns(
        surprisals_df,
        anomaly_score=score_expr,
        main_reason=f"greatest({reason_structs}).reason",
        usualness=f"-({score_expr})",
    )
    # Floating-point sums can change when a task is recomputed, so materialize the scores before ranking.
    return number_rows(
        materialize(scored_df), ["usualness", "id_registro"], "rank"
    ).drop("usualness")
