"""Executive report and fraud KPI queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart import scratch
from cardmart.analytics import executive, kpis
from cardmart.inputs import Inputs, find_feed_path
from cardmart.operators import lenient
from cardmart.plans.reports import (
    read_feed_report_rows,
    build_validated_kpi_rows,
    write_executive_reports,
    write_kpi_tables,
)
from cardmart.queries.loads import warehouse_view
from cardmart.sources.parquet import write_table


def _run_executive_report(
    spark: SparkSession, data_dir: str, report_name: str
) -> DataFrame:
    report_rows_df = read_feed_report_rows(spark, find_feed_path(spark, data_dir))
    return write_executive_reports(
        report_rows_df, scratch.new_temp_path(spark, "reports"), only=[report_name]
    )[report_name]


def _read_kpi_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_report_rows(spark, find_feed_path(spark, data_dir), for_kpis=True)


def report_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraud rate and fraud by channel and by merchant category, from the raw feed."""
    return _run_executive_report(spark, data_dir, "fraud")


def report_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity by profession and mean income by gender, from the raw feed."""
    return _run_executive_report(spark, data_dir, "demographic")


def report_territorial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activity for every province and the five most active cities, from the raw feed."""
    return _run_executive_report(spark, data_dir, "territorial")


def report_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total volume, commission and tax, and volume by card tier, from the raw feed."""
    return _run_executive_report(spark, data_dir, "financial")


def warehouse_executive_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive report breakdowns from the loaded warehouse instead of the raw feed."""
    report_rows_df = lenient.from_warehouse(warehouse_view(spark, data_dir))
    return write_table(
        executive.breakdowns(report_rows_df),
        scratch.new_temp_path(spark, "reports"),
        "breakdowns",
    )


def kpi_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five KPI tables and return a single row of headline metrics and table row counts."""
    return write_kpi_tables(
        _read_kpi_rows(spark, data_dir), scratch.new_temp_path(spark, "kpis")
    )


def validated_kpi_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI report on accepted transactions only, so that its metrics match the warehouse."""
    return write_kpi_tables(
        build_validated_kpi_rows(Inputs.from_folder(spark, data_dir)),
        scratch.new_temp_path(spark, "kpis"),
    )


def kpi_fraud_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by fraud amount, from the raw feed."""
    return kpis.top_fraud_cities(_read_kpi_rows(spark, data_dir))


def kpi_fraud_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly fraudulent and legitimate activity in the raw feed, flagging the peak quarters."""
    return kpis.quarterly_fraud(_read_kpi_rows(spark, data_dir))


def kpi_fraud_card_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card tier's fraud amount, count, share and average ticket, from the raw feed."""
    return kpis.fraud_by_card_tier(_read_kpi_rows(spark, data_dir))


def kpi_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by fraud count, from the raw feed."""
    return kpis.top_fraud_merchants(_read_kpi_rows(spark, data_dir))


def kpi_fraud_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fraud with its trend and its highest and lowest months, from the raw feed."""
    return kpis.monthly_fraud(_read_kpi_rows(spark, data_dir))
