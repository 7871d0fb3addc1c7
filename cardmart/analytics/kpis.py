"""The five fraud KPI tables, computed from the report rows of ``operators.lenient``.

Unpartitioned windows are safe here: they run over one row per month or quarter, or a small top-k result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardmart.functions.aggregates import (
    IS_FRAUD,
    fraud_amount,
    percent,
    ratio,
    records,
    total,
    trend_intercept,
    trend_slope,
)
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.operators.summaries import top_k, with_grand_total

# The label columns that the KPIs group by.
LABELS = ("ciudad", "categoria_tarjeta", "nombre_comercio")

_AVG_FRAUD_AMOUNT = ratio("fraud_amount", "fraud_count")


def _aggregate_frauds_by(rows: DataFrame, alias: str, column: str) -> DataFrame:
    """Aggregate fraud amount and count by ``column``, excluding rows where it is null."""
    measures = aliased_columns(
        fraud_amount=total("monto_transaccion", 6),
        fraud_count=records(f"{column} IS NOT NULL"),
    )
    return (
        rows.where(IS_FRAUD)
        .groupBy(*aliased_columns(**{alias: column}))
        .agg(*measures)
        .where("fraud_count > 0")
    )


def _is_first_row(order_by: str) -> str:
    return f"row_number() OVER (ORDER BY {order_by}) = 1"


def preaggregate_kpi_rows(
    rows: DataFrame, label_columns: Sequence[str] = LABELS
) -> DataFrame:
    """Pre-aggregate rows without changing the KPIs: sum frauds by month and labels, and count the rest by quarter.

    The two are aggregated separately so that labels and amounts only need cleaning for fraud rows.
    """
    fraud_groups = rows.where(IS_FRAUD).groupBy(
        "es_fraude", "month", "quarter", *label_columns
    )
    non_fraud_groups = rows.where(f"NOT {IS_FRAUD}").groupBy("es_fraude", "quarter")
    fraud_totals = fraud_groups.agg(
        *aliased_columns(
            records=records(), monto_transaccion=total("monto_transaccion", 6)
        )
    )
    return fraud_totals.unionByName(
        non_fraud_groups.agg(*aliased_columns(records=records())),
        allowMissingColumns=True,
    )


def top_fraud_cities(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by fraud amount."""
    top_cities = top_k(
        _aggregate_frauds_by(rows, "city", "ciudad"), k, "fraud_amount", "city"
    )
    return top_cities.select("city", "rank", "fraud_amount", "fraud_count")


def quarterly_fraud(rows: DataFrame) -> DataFrame:
    """Compare fraudulent and legitimate activity for each quarter with fraud, and flag the peak quarters.

    Ties for the peak count go to the earliest quarter; all quarters tied for the peak amount are flagged.
    """
    measures = aliased_columns(
        fraud_count=records(f"{IS_FRAUD} AND quarter IS NOT NULL"),
        legit_count=records("es_fraude = 0"),
        fraud_amount=fraud_amount(6),
    )
    return derive_columns(
        rows.groupBy("quarter").agg(*measures).where("fraud_count > 0"),
        is_peak_count=_is_first_row("fraud_count DESC, quarter"),
        is_peak_amount="fraud_amount = max(fraud_amount) OVER ()",
    )


def fraud_by_card_tier(rows: DataFrame) -> DataFrame:
    """Compute each card tier's fraud amount, fraud count, share of the total amount and average ticket."""
    tiers = with_grand_total(
        _aggregate_frauds_by(rows, "tier", "categoria_tarjeta"),
        "fraud_amount",
        "all_tiers",
    )
    return derive_columns(
        tiers,
        share_pct=percent("fraud_amount", "all_tiers"),
        avg_ticket=_AVG_FRAUD_AMOUNT,
    ).drop("all_tiers")


def top_fraud_merchants(rows: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` merchant names by fraud count, with the mean count across those ``k``."""
    top_merchants = top_k(
        _aggregate_frauds_by(rows, "merchant", "nombre_comercio"),
        k,
        "fraud_count",
        "merchant",
    )
    projected = top_merchants.select("merchant", "rank", "fraud_count", "fraud_amount")
    return derive_columns(
        projected,
        avg_ticket=_AVG_FRAUD_AMOUNT,
        top_avg_count="avg(fraud_count) OVER ()",
    )


def monthly_fraud(rows: DataFrame) -> DataFrame:
    """Aggregate fraud by month, fit a linear trend to the amount and flag the highest and lowest months.

    The trend is fitted on a consecutive month index, so months without fraud are skipped and leave no gap.
    """
    monthly_totals = derive_columns(
        _aggregate_frauds_by(rows, "month", "month"),
        month_index="row_number() OVER (ORDER BY month) - 1",
        months="count(*) OVER ()",
        overall="sum(fraud_amount) OVER ()",
    )
    with_slope = derive_columns(
        monthly_totals,
        slope=trend_slope(
            "sum(month_index * fraud_amount) OVER ()", "overall", "months"
        ),
    )
    return derive_columns(
        with_slope, intercept=trend_intercept("slope", "overall", "months")
    ).select(
        "month",
        "month_index",
        "fraud_amount",
        "fraud_count",
        "slope",
        "intercept",
        *aliased_columns(
            fitted="intercept + slope * month_index",
            direction="CASE WHEN slope > 0 THEN 'rising' WHEN slope <= 0 THEN 'falling' END",
            is_max=_is_first_row("fraud_amount DESC, month"),
            is_min=_is_first_row("fraud_amount, month"),
        ),
    )


KPI_TABLES = {
    "kpi_cities": top_fraud_cities,
    "kpi_quarters": quarterly_fraud,
    "kpi_card_tiers": fraud_by_card_tier,
    "kpi_merchants": top_fraud_merchants,
    "kpi_months": monthly_fraud,
}
