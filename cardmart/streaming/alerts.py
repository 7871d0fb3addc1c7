"""Alerts on purchases that were approved shortly after a fraud on the same card.

Either record can arrive first, with unbounded delay, so every approved purchase must be retained. That
is too much for a state store, so the history is a Parquet table partitioned by week, with the rare
frauds stored separately from the purchases and each file sorted by card. A micro-batch reads frauds
only for the weeks relevant to its rows, and purchases only for the weeks in its frauds' alert windows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cardmart import files, scratch
from cardmart.analytics.accounts import select_card_transactions
from cardmart.functions.aggregates import IS_FRAUD
from cardmart.functions.sql import create_literal_df, derive_columns, aliased_columns
from cardmart.inputs import Inputs
from cardmart.operators.summaries import join_summary
from cardmart.schema import APPROVED, MONEY, to_ddl

_ALERT_COLUMNS = {
    "id_registro": "bigint",
    "card": "string",
    "tx_date": "date",
    "amount": MONEY,
    "es_fraude": "int",
}
_HISTORY_SCHEMA = to_ddl({**_ALERT_COLUMNS, "batch": "bigint"})
_CARD_DAY_KEY = ["card", "tx_date"]
_DAYS_PER_WEEK = 7


def _expand_alert_windows(frauds_df: DataFrame, days: int) -> DataFrame:
    """Return the distinct (card, date) pairs that fall 1 to ``days`` days after a fraud."""
    window_dates_expr = (
        f"explode(sequence(date_add(tx_date, 1), date_add(tx_date, {days}))) AS tx_date"
    )
    return frauds_df.selectExpr("card", window_dates_expr).distinct()


def _get_week_partitions(
    dates: Iterable[int], min_offset: int, max_offset: int
) -> set[str]:
    """Return the week partitions covering ``min_offset`` to ``max_offset`` days (inclusive) after each date."""
    return {
        f"week={(date + offset) // _DAYS_PER_WEEK}"
        for date in dates
        for offset in range(min_offset, max_offset + 1)
    }


def _read_prior_batches(
    spark: SparkSession, table_path: str, weeks: set[str], batch_id: int
) -> DataFrame:
    """Read the rows that earlier batches wrote to the given week partitions, without listing other weeks' files."""
    paths = [
        f"{table_path}/{week}"
        for week in files.matches(spark, table_path, "week=*")
        if week in weeks
    ]
    if not paths:
        return create_literal_df(spark, [], _HISTORY_SCHEMA)
    return (
        spark.read.schema(_HISTORY_SCHEMA)
        .option("basePath", table_path)
        .parquet(*paths)
        .where(f"batch < {batch_id}")
    )


def _find_new_alerts(
    batch_df: DataFrame, history_path: str, batch_id: int, days: int
) -> DataFrame:
    """Return this batch's purchases in any alert window, plus earlier purchases on newly covered days."""
    spark = batch_df.sparkSession
    has_fraud_by_date = dict(
        batch_df.groupBy(*aliased_columns(date="unix_date(tx_date)"))
        .agg(*aliased_columns(fraud=f"any({IS_FRAUD})"))
        .collect()
    )
    fraud_dates = [date for date, has_fraud in has_fraud_by_date.items() if has_fraud]
    fraud_weeks = _get_week_partitions(
        has_fraud_by_date, -days, -1
    ) | _get_week_partitions(fraud_dates, 0, days - 1)
    prior_frauds_df = _read_prior_batches(
        spark, f"{history_path}/kind=fraud", fraud_weeks, batch_id
    )
    prior_purchases_df = _read_prior_batches(
        spark,
        f"{history_path}/kind=purchase",
        _get_week_partitions(fraud_dates, 1, days),
        batch_id,
    )

    prior_windows_df = _expand_alert_windows(prior_frauds_df, days)
    new_windows_df = _expand_alert_windows(batch_df.where(IS_FRAUD), days).join(
        prior_windows_df, _CARD_DAY_KEY, "left_anti"
    )
    batch_alerts_df = join_summary(
        batch_df.where("approved"),
        prior_windows_df.union(new_windows_df),
        _CARD_DAY_KEY,
        "left_semi",
    )
    retroactive_alerts_df = join_summary(
        prior_purchases_df, new_windows_df, _CARD_DAY_KEY, "left_semi"
    )
    return batch_alerts_df.select(*_ALERT_COLUMNS).union(
        retroactive_alerts_df.select(*_ALERT_COLUMNS)
    )


def _write_history(batch_df: DataFrame, history_path: str, batch_id: int) -> None:
    """Write a batch to the history table. A retry is idempotent, as it overwrites only that batch's partitions."""
    kind_expr = f"explode(array_compact(array(if(approved, 'purchase', NULL), if({IS_FRAUD}, 'fraud', NULL))))"
    history_df = derive_columns(
        batch_df,
        kind=kind_expr,
        week=f"floor(unix_date(tx_date) / {_DAYS_PER_WEEK})",
        batch=f"{batch_id}L",
    )
    partition_columns = ["kind", "week", "batch"]
    sorted_df = (
        history_df.drop("approved")
        .hint("rebalance", "kind", "week")
        .sortWithinPartitions(*partition_columns, "card")
    )
    sorted_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        history_path, "overwrite", partition_columns
    )


def alert_on_use_after_fraud(
    stream: Inputs, folder: str, days: int = 7
) -> DataStreamWriter:
    """Append one alert for each approved purchase dated 1 to ``days`` days after a fraud on its card."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(stream.spark):
            materialized_df = scratch.materialize(batch_df)
            alerts_df = _find_new_alerts(
                materialized_df, f"{folder}/history", batch_id, days
            )
            alerts_df.write.parquet(
                f"{folder}/alerts/batch={batch_id}", mode="overwrite"
            )
            _write_history(materialized_df, f"{folder}/history", batch_id)

    transactions_df = select_card_transactions(
        stream.transactions("estado_transaccion")
    )
    transactions_df = transactions_df.selectExpr(
        *_ALERT_COLUMNS, f"estado_transaccion <=> '{APPROVED}' AS approved"
    )
    relevant_df = transactions_df.where(f"approved OR {IS_FRAUD}")
    return relevant_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by ``alert_on_use_after_fraud``."""
    return (
        spark.read.schema(to_ddl(_ALERT_COLUMNS))
        .parquet(f"{folder}/alerts")
        .select(*_ALERT_COLUMNS)
    )
