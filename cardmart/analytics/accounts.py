"""Card- and customer-level analytics: statements, balances, velocity and attribute history.

The data is skewed: one card can hold a third of all transactions. Window functions therefore never
run over a card's raw rows, which are either pre-aggregated to one row per day or processed with
``operators.sequences.add_running_values``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardmart.functions.aggregates import IS_FRAUD, percent, total
from cardmart.functions.dates import format_month
from cardmart.functions.folding import fold_case_and_accents
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.operators.sequences import add_running_values
from cardmart.operators.summaries import join_summary
from cardmart.schema import APPROVED, MERCHANT_KEY_COLUMNS
from cardmart.scratch import materialize

_CARD_DATE_WINDOW = "PARTITION BY card ORDER BY unix_date(tx_date)"


def select_card_transactions(transactions: DataFrame) -> DataFrame:
    """Rename transaction columns to the names used in card-level results: ``card``, ``tx_date`` and ``amount``."""
    column_mapping = {
        "numero_enmascarado": "card",
        "fecha_transaccion": "tx_date",
        "monto_transaccion": "amount",
    }
    return transactions.withColumnsRenamed(column_mapping)


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Find duplicate purchases (same card, date, merchant and amount) and the excess amount they add."""
    dedup_keys = ["card", "tx_date", *MERCHANT_KEY_COLUMNS, "amount"]
    batch_aggs = aliased_columns(
        copies="count(*)", first_id="min(id_registro)", last_id="max(id_registro)"
    )
    batch_counts = (
        select_card_transactions(transactions)
        .groupBy(*dedup_keys, "fecha_lote")
        .agg(*batch_aggs)
    )
    purchase_aggs = aliased_columns(
        copies="sum(copies)",
        first_id="min(first_id)",
        last_id="max(last_id)",
        deliveries="count(*)",
    )
    purchase_counts = batch_counts.groupBy(*dedup_keys).agg(*purchase_aggs)
    return derive_columns(
        purchase_counts.where("copies > 1"),
        excess_amount="cast(amount * (copies - 1) AS decimal(38,2))",
    )


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Aggregate charges and points per card and month, with the opening and closing balances."""
    sort_key = "struct(tx_date, id_registro)"
    closing_struct = """struct(
        saldo_posterior AS closing_balance, pago_minimo AS minimum_payment, limite_credito AS credit_limit
    )"""
    by_card_month = select_card_transactions(transactions).groupBy(
        "card", *aliased_columns(month=format_month("tx_date"))
    )
    statements = by_card_month.agg(
        *aliased_columns(
            tx_count="count(*)",
            total_amount=total("monto_total"),
            points="coalesce(sum(puntos_generados), 0)",
            opening_balance=f"min_by(saldo_anterior, {sort_key})",
            closing=f"max_by({closing_struct}, {sort_key})",
        )
    )
    utilization_expr = (
        f"if(credit_limit > 0, {percent('closing_balance', 'credit_limit')}, NULL)"
    )
    return derive_columns(
        statements.select("*", "closing.*").drop("closing"),
        utilization_pct=utilization_expr,
    )


def find_balance_discrepancies(transactions: DataFrame) -> DataFrame:
    """Find transactions whose opening balance differs from the card's previous closing balance.

    A negative gap indicates a payment; a positive gap indicates transactions missing from the feed.
    """
    order_columns = ["tx_date", "id_registro"]
    balances = materialize(
        select_card_transactions(transactions).select(
            "card", *order_columns, "saldo_anterior", "saldo_posterior"
        )
    )
    with_previous = add_running_values(
        balances,
        ["card"],
        order_columns,
        previous="struct(id_registro, tx_date, saldo_posterior)",
    )
    return with_previous.where("saldo_anterior <> previous.saldo_posterior").select(
        "id_registro",
        "card",
        *aliased_columns(
            previous_id="previous.id_registro",
            days_between="datediff(tx_date, previous.tx_date)",
            previous_closing="previous.saldo_posterior",
            opening_balance="saldo_anterior",
            gap="saldo_anterior - previous.saldo_posterior",
        ),
    )


def card_velocity(
    transactions: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute each card's daily activity, with trailing totals for each calendar-day window in ``window_days``."""
    daily_aggs = aliased_columns(
        tx_count="count(*)",
        city_count="count(DISTINCT id_ciudad)",
        amount=total("amount"),
    )
    rolling_exprs = {}
    for days in window_days:
        over_clause = f"OVER ({_CARD_DATE_WINDOW} RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
        rolling_exprs |= {
            f"tx_{days}d": f"sum(tx_count) {over_clause}",
            f"amount_{days}d": f"sum(amount) {over_clause}",
        }
    return derive_columns(
        select_card_transactions(transactions)
        .groupBy("card", "tx_date")
        .agg(*daily_aggs),
        **rolling_exprs,
        days_since_previous=f"datediff(tx_date, lag(tx_date) OVER ({_CARD_DATE_WINDOW}))",
    ).drop("amount")


def find_amount_outliers(
    transactions: DataFrame, min_purchases: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Find purchases more than ``iqr_multiplier`` interquartile ranges above their card's upper quartile.

    Quartiles are exact and use the nearest-rank method, without interpolation. Refunds are excluded.
    """
    purchases = select_card_transactions(transactions).where("amount > 0")
    purchases = materialize(
        purchases.select("id_registro", "card", "amount", "es_fraude")
    )
    purchase_counts = (
        purchases.groupBy("card").count().where(f"count >= {min_purchases}")
    )
    quartile_positions = purchase_counts.selectExpr(
        "card", "explode(array((count + 3) div 4, (3 * count + 3) div 4)) AS position"
    )
    ranked = add_running_values(purchases, ["card"], ["amount", "id_registro"])
    quartile_rows = ranked.join(quartile_positions, ["card", "position"])
    quartiles = quartile_rows.groupBy("card").agg(
        *aliased_columns(q1="min(amount)", q3="max(amount)")
    )
    outliers = join_summary(purchases, quartiles, "card").where(
        f"amount > q3 + {iqr_multiplier} * (q3 - q1)"
    )
    return outliers.select("id_registro", "card", "amount", "q1", "q3", "es_fraude")


def sessionize_frauds(transactions: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize each card's frauds into episodes; a gap of more than ``max_gap_days`` starts a new one."""
    frauds = select_card_transactions(transactions.where(IS_FRAUD))
    fraud_aggs = aliased_columns(frauds="count(*)", lost=total("amount"))
    daily_merchant_frauds = materialize(
        frauds.groupBy("card", "tx_date", *MERCHANT_KEY_COLUMNS).agg(*fraud_aggs)
    )
    is_episode_start = f"coalesce(datediff(tx_date, lag(tx_date) OVER ({_CARD_DATE_WINDOW})) > {max_gap_days}, true)"
    fraud_days = derive_columns(
        daily_merchant_frauds.select("card", "tx_date").distinct(),
        opens_case=is_episode_start,
    )
    episodes = derive_columns(
        fraud_days, episode=f"int(count_if(opens_case) OVER ({_CARD_DATE_WINDOW}))"
    )
    return (
        daily_merchant_frauds.join(episodes, ["card", "tx_date"])
        .groupBy("card", "episode")
        .agg(
            *aliased_columns(
                start_date="min(tx_date)",
                end_date="max(tx_date)",
                fraud_count="sum(frauds)",
                merchant_count=f"count(DISTINCT {', '.join(MERCHANT_KEY_COLUMNS)})",
                fraud_amount="sum(lost)",
            )
        )
    )


def customer_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's income and credit score.

    Customers are keyed by name (ignoring case and accents) and birth date. Missing values are
    forward-filled, and a new version starts whenever either value changes.
    """
    customer_keys = ["cliente_key", "fecha_nacimiento"]
    order_columns = ["fecha_transaccion", "id_registro"]
    keyed = derive_columns(
        transactions, cliente_key=fold_case_and_accents("nombre_cliente")
    )
    customer_rows = materialize(
        keyed.select(
            *customer_keys, *order_columns, "ingresos_mensuales", "score_crediticio"
        )
    )

    with_previous = add_running_values(
        customer_rows,
        customer_keys,
        order_columns,
        income="ingresos_mensuales",
        score="score_crediticio",
    )
    forward_filled = derive_columns(
        with_previous,
        ingresos_mensuales="coalesce(ingresos_mensuales, income)",
        score_crediticio="coalesce(score_crediticio, score)",
    )
    version_starts = forward_filled.where(
        "position = 1 OR NOT (ingresos_mensuales <=> income AND score_crediticio <=> score)"
    )
    version_columns = [
        "row",
        "fecha_transaccion",
        "ingresos_mensuales",
        "score_crediticio",
    ]
    version_starts = version_starts.withColumnRenamed("position", "row").select(
        *customer_keys, *version_columns
    )

    # Each boundary closes the previous version; a sentinel after the customer's last row closes the final one.
    end_sentinels = customer_rows.groupBy(*customer_keys).agg(
        *aliased_columns(row="count(*) + 1")
    )
    boundaries = materialize(
        version_starts.unionByName(end_sentinels, allowMissingColumns=True)
    )
    version_struct = f"struct({', '.join(version_columns)})"
    versions = add_running_values(
        boundaries, customer_keys, ["row"], opening=version_struct
    ).where("position > 1")
    return versions.select(
        *customer_keys,
        *aliased_columns(
            version="int(position - 1)",
            ingresos_mensuales="opening.ingresos_mensuales",
            score_crediticio="opening.score_crediticio",
            valid_from="opening.fecha_transaccion",
            valid_to="fecha_transaccion",
            tx_count="row - opening.row",
        ),
    )


def card_misuse(transactions: DataFrame) -> DataFrame:
    """Find approved purchases that violate the card's terms, one row per ``breach``.

    A violation is a purchase before the issue date, after the expiry date, or leaving the balance over the limit.
    The limit and balance are included because a misparsed limit such as ``$1.234`` causes false positives.
    """
    breaches_expr = """array_compact(array(
        if(tx_date < fecha_emision, 'before_issue', NULL),
        if(tx_date > fecha_vencimiento, 'after_expiry', NULL),
        if(saldo_posterior > limite_credito, 'over_limit', NULL)
    ))"""
    approved = select_card_transactions(transactions).where(
        f"estado_transaccion = '{APPROVED}' AND amount > 0"
    )
    violations = derive_columns(approved, breach=f"explode({breaches_expr})")
    credit_columns = aliased_columns(
        credit_limit="limite_credito", closing_balance="saldo_posterior"
    )
    return violations.select(
        "id_registro",
        "breach",
        "card",
        "tx_date",
        "amount",
        "es_fraude",
        *credit_columns,
    )
