"""Streaming aggregations persisted to tables: weekly fraud metrics and per-card state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardmart.analytics.accounts import select_card_transactions
from cardmart.functions.aggregates import FRAUD_COUNT, IS_FRAUD, fraud_amount, total
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.functions.text import coalesce_unknown
from cardmart.inputs import Inputs
from cardmart.schema import MONEY
from cardmart.sources.keyed_table import ChangeLog, KeyedTable


def _write_updates(
    metrics_df: DataFrame, write_batch: Callable[[DataFrame, int], None], folder: str
) -> DataStreamWriter:
    """Write the groups updated by each batch. Rows hold totals rather than deltas, so retries are idempotent."""
    writer = metrics_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def weekly_fraud_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that ``monitor_weekly_fraud`` maintains under ``folder``."""
    key_columns = {
        "week_start": "date",
        "id_categoria_comercio": "bigint",
        "channel": "string",
    }
    metric_columns = {
        "tx_count": "bigint",
        "fraud_count": "bigint",
        "fraud_amount": "decimal(38,2)",
        "alert": "boolean",
    }
    return KeyedTable(
        spark, f"{folder}/weeks", key_columns | metric_columns, list(key_columns)
    )


def monitor_weekly_fraud(
    stream: Inputs, folder: str, min_frauds: int = 3, min_fraud_pct: int = 10
) -> DataStreamWriter:
    """Count fraud per week, merchant category and channel, and flag the groups with a high fraud rate."""
    group_keys = aliased_columns(
        week_start="trunc(fecha_transaccion, 'week')",
        channel=coalesce_unknown("canal_transaccion"),
    )
    grouped = stream.transactions("canal_transaccion").groupBy(
        "id_categoria_comercio", *group_keys
    )
    metrics_df = grouped.agg(
        *aliased_columns(
            tx_count="count(*)", fraud_count=FRAUD_COUNT, fraud_amount=fraud_amount()
        )
    )
    alert_expr = f"fraud_count >= {min_frauds} AND 100 * fraud_count >= {min_fraud_pct} * tx_count"
    table = weekly_fraud_table(stream.spark, folder)
    return _write_updates(
        derive_columns(metrics_df, alert=alert_expr),
        lambda updates_df, _: table.upsert(updates_df),
        folder,
    )


def card_state_table(spark: SparkSession, folder: str) -> ChangeLog:
    """Return the table that ``track_cards`` maintains under ``folder``."""
    columns = {
        "card": "string",
        "tx_count": "bigint",
        "amount_sum": "decimal(38,2)",
        "fraud_count": "bigint",
        "first_date": "date",
        "last_date": "date",
        "last_fraud_date": "date",
        "current_balance": MONEY,
        "minimum_payment": MONEY,
    }
    return ChangeLog(spark, f"{folder}/cards", columns, ["card"])


def track_cards(stream: Inputs, folder: str) -> DataStreamWriter:
    """Track each card's totals, last fraud date and current balance. Late rows never overwrite a newer balance.

    The state is a mergeable aggregate, so rows for a hot key are partially aggregated before the shuffle.
    """
    balance_expr = (
        "struct(saldo_posterior AS current_balance, pago_minimo AS minimum_payment)"
    )
    grouped = select_card_transactions(
        stream.transactions("saldo_posterior", "pago_minimo")
    ).groupBy("card")
    metrics_df = grouped.agg(
        *aliased_columns(
            tx_count="count(*)",
            amount_sum=total("amount"),
            fraud_count=FRAUD_COUNT,
            first_date="min(tx_date)",
            last_date="max(tx_date)",
            last_fraud_date=f"max(if({IS_FRAUD}, tx_date, NULL))",
            latest=f"max_by({balance_expr}, struct(tx_date, id_registro))",
        )
    )
    return _write_updates(
        metrics_df.select("*", "latest.*"),
        card_state_table(stream.spark, folder).append,
        folder,
    )
