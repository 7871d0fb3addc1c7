"""Queries that backfill each streaming job from the stored feed in micro-batches and read its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart import scratch
from cardmart.inputs import Inputs, find_feed_path
from cardmart.operators.dimensions import join_dimensions
from cardmart.schema import DERIVED_TABLES, DIMENSIONS
from cardmart.session import borrowed_defaults
from cardmart.sources.catalogs import Catalogs
from cardmart.sources.warehouse import Warehouse
from cardmart.streaming import alerts, monitors, resends
from cardmart.streaming.deliveries import run_available_now, replay
from cardmart.streaming.jobs import JOBS


def _run_backfill(spark: SparkSession, data_dir: str, job_name: str) -> str:
    """Run a streaming job over the entire stored feed and return its output directory."""
    output_dir = scratch.new_temp_path(spark, job_name)
    with scratch.scope(spark), borrowed_defaults(spark):
        inputs = Inputs(
            replay(spark, find_feed_path(spark, data_dir)),
            Catalogs.from_folder(spark, data_dir),
        )
        run_available_now(JOBS[job_name](inputs, output_dir))
    return output_dir


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse incrementally and return each fact row with its record ID and dimension attributes."""
    warehouse = Warehouse(spark, _run_backfill(spark, data_dir, "warehouse"))
    return join_dimensions(warehouse.snapshot(DERIVED_TABLES)).select(
        "id_registro",
        *(dimension.id for dimension in DIMENSIONS),
        "nombre_cliente",
        "numero_enmascarado",
        "fecha_transaccion",
        "comercio_key",
        "id_ciudad",
        "monto_transaccion",
        "monto_total",
        "es_fraude",
    )


def stream_category_fraud_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly fraud metrics by merchant category and channel, flagging weeks with a high fraud rate."""
    return monitors.weekly_fraud_table(
        spark, _run_backfill(spark, data_dir, "weekly-fraud")
    ).read()


def stream_card_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals, latest fraud and current balance for each card."""
    return monitors.card_state_table(
        spark, _run_backfill(spark, data_dir, "card-state")
    ).read()


def stream_drop_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed with resent records deduplicated."""
    return resends.read_deduplicated_records(
        spark, _run_backfill(spark, data_dir, "first-copies")
    )


def stream_use_after_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases approved within a week after a fraudulent transaction on the same card."""
    return alerts.read_alerts(spark, _run_backfill(spark, data_dir, "use-after-fraud"))
