"""Fraud and financial metrics over all accepted transactions, by period, location and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.analytics import portfolio
from cardmart.inputs import Inputs


def warehouse_top_fraud_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by fraud amount, based on cleaned and validated transactions."""
    inputs = Inputs.from_folder(spark, data_dir)
    return portfolio.top_fraud_cities(inputs.frauds(), inputs.catalogs)


def top_cities_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fraud amounts of the three cities with the highest fraud losses."""
    inputs = Inputs.from_folder(spark, data_dir)
    return portfolio.top_cities_monthly(inputs.frauds(), inputs.catalogs)


def forecast_monthly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's fraud for each city from its monthly trend."""
    return portfolio.forecast_monthly_fraud(
        Inputs.from_folder(spark, data_dir).frauds()
    )


def fraud_quarter_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-over-quarter percentage change in fraud count."""
    return portfolio.fraud_quarter_change(Inputs.from_folder(spark, data_dir).frauds())


def fraud_amount_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of fraudulent amounts."""
    return portfolio.fraud_amount_dispersion(
        Inputs.from_folder(spark, data_dir).frauds()
    )


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each combination of profession and marital status."""
    inputs = Inputs.from_folder(spark, data_dir)
    return portfolio.fraud_rate_by_segment(
        inputs.transactions("id_profesion", "id_estado_civil"), inputs.catalogs
    )


def fraud_by_card_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by card age on the transaction date."""
    return portfolio.fraud_by_card_age(
        Inputs.from_folder(spark, data_dir).transactions("fecha_emision")
    )


def territory_fraud_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud and card counts per city, rolled up to province, country and grand total."""
    inputs = Inputs.from_folder(spark, data_dir)
    return portfolio.territory_fraud_rollup(inputs.transactions(), inputs.catalogs)


def financial_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, interest, discounts, tax and cashback by quarter, tier and channel, with subtotals."""
    inputs = Inputs.from_folder(spark, data_dir)
    transactions_df = inputs.transactions(
        "id_categoria_tarjeta", "canal_transaccion", *portfolio.CUBE_MEASURES.values()
    )
    return portfolio.financial_cube(transactions_df, inputs.catalogs)
