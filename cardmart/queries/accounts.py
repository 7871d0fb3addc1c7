"""Card-level and customer-level history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.analytics import accounts
from cardmart.inputs import Inputs


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchases, ignoring spelling differences, and the amount by which they overstate totals."""
    return accounts.duplicate_transactions(
        Inputs.from_folder(spark, data_dir).transactions()
    )


def card_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly card statements with charges, points, balances, minimum payment and credit utilization."""
    required_columns = (
        "monto_total",
        "puntos_generados",
        "saldo_anterior",
        "saldo_posterior",
        "pago_minimo",
        "limite_credito",
    )
    return accounts.monthly_statements(
        Inputs.from_folder(spark, data_dir).transactions(*required_columns)
    )


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between a card's opening balance and its previous closing balance."""
    required_columns = ("saldo_anterior", "saldo_posterior")
    return accounts.find_balance_discrepancies(
        Inputs.from_folder(spark, data_dir).transactions(*required_columns)
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's daily activity with rolling 7-day and 30-day totals."""
    return accounts.card_velocity(Inputs.from_folder(spark, data_dir).transactions())


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose amount is a high outlier for their card."""
    return accounts.find_amount_outliers(
        Inputs.from_folder(spark, data_dir).transactions()
    )


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's fraudulent transactions into episodes, with their duration, scope and amount."""
    return accounts.sessionize_frauds(Inputs.from_folder(spark, data_dir).frauds())


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated history of each customer's income and credit score."""
    required_columns = (
        "nombre_cliente",
        "fecha_nacimiento",
        "ingresos_mensuales",
        "score_crediticio",
    )
    return accounts.customer_history(
        Inputs.from_folder(spark, data_dir).transactions(*required_columns)
    )


def card_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases approved before the card's issue date, after its expiry date or over its credit limit."""
    required_columns = (
        "estado_transaccion",
        "fecha_emision",
        "fecha_vencimiento",
        "saldo_posterior",
        "limite_credito",
    )
    return accounts.card_misuse(
        Inputs.from_folder(spark, data_dir).transactions(*required_columns)
    )
