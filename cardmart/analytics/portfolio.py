"""Portfolio-level fraud and financial metrics over accepted transactions, by period, location and segment.

Transactions are aggregated by id before catalog labels are joined. Unpartitioned windows are safe
here: they run over one row per quarter or per catalog city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardmart.functions.aggregates import (
    FRAUD_COUNT,
    IS_FRAUD,
    fraud_amount,
    percent,
    ratio,
    total,
    trend_intercept,
    trend_slope,
)
from cardmart.functions.dates import format_month, format_quarter
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.functions.text import coalesce_unknown
from cardmart.operators.summaries import top_k
from cardmart.schema import (
    CARD_TIERS,
    CITIES,
    MARITAL_STATUSES,
    PROFESSIONS,
    PROVINCES,
    UNKNOWN,
    Catalog,
)
from cardmart.sources.catalogs import Catalogs

CUBE_MEASURES = {
    "amount": "monto_transaccion",
    "interest": "interes_generado",
    "discount": "descuento_aplicado",
    "tax": "impuesto",
    "cashback": "cashback",
    "total_amount": "monto_total",
}

_TOTAL_AMOUNT = total("monto_transaccion")
_FRAUD_RATE = percent("fraud_count", "tx_count")


def _join_catalog_label(
    df: DataFrame, catalogs: Catalogs, catalog: Catalog, alias: str
) -> DataFrame:
    return df.join(
        catalogs[catalog].withColumnRenamed(catalog.label, alias), catalog.id, "left"
    )


def fraud_quarter_change(transactions: DataFrame) -> DataFrame:
    """Compute each quarter's fraud count and its percent change from the previous quarter with fraud."""
    by_quarter = transactions.where(IS_FRAUD).groupBy(
        *aliased_columns(quarter=format_quarter("fecha_transaccion"))
    )
    previous_count = "lag(fraud_count) OVER (ORDER BY quarter)"
    counts = by_quarter.agg(*aliased_columns(fraud_count="count(*)"))
    return derive_columns(
        counts, change_pct=percent(f"fraud_count - {previous_count}", previous_count)
    )


def fraud_rate_by_segment(transactions: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Compute the fraud rate for each combination of profession and marital status."""
    counts = transactions.groupBy(PROFESSIONS.id, MARITAL_STATUSES.id).agg(
        *aliased_columns(rows="count(*)", frauds=FRAUD_COUNT)
    )
    labelled = _join_catalog_label(
        _join_catalog_label(counts, catalogs, PROFESSIONS, "profession"),
        catalogs,
        MARITAL_STATUSES,
        "status",
    )
    by_segment = labelled.groupBy(
        *aliased_columns(
            profession=coalesce_unknown("profession"),
            marital_status=coalesce_unknown("status"),
        )
    )
    return derive_columns(
        by_segment.agg(
            *aliased_columns(tx_count="sum(rows)", fraud_count="sum(frauds)")
        ),
        fraud_rate_pct=_FRAUD_RATE,
    )


def fraud_amount_dispersion(transactions: DataFrame) -> DataFrame:
    """Return a single row with the count, mean and sample standard deviation of fraud amounts."""
    return transactions.where(IS_FRAUD).select(
        *aliased_columns(
            fraud_count="count(*)",
            avg_amount=ratio(_TOTAL_AMOUNT, "count(*)"),
            stddev_amount="stddev_samp(monto_transaccion)",
        )
    )


def fraud_by_card_age(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate by card age band, in 365-day years; null or negative ages are labelled unknown."""
    age_band_expr = f"""CASE
        WHEN days >= 5 * 365 THEN '5+'
        WHEN days >= 3 * 365 THEN '3-5'
        WHEN days >= 365 THEN '1-3'
        WHEN days >= 0 THEN '<1'
        ELSE '{UNKNOWN}'
    END"""
    by_age_band = derive_columns(
        transactions, days="datediff(fecha_transaccion, fecha_emision)"
    ).groupBy(*aliased_columns(age_band=age_band_expr))
    return derive_columns(
        by_age_band.agg(*aliased_columns(tx_count="count(*)", fraud_count=FRAUD_COUNT)),
        fraud_rate_pct=_FRAUD_RATE,
    )


def top_fraud_cities(
    transactions: DataFrame, catalogs: Catalogs, k: int = 10
) -> DataFrame:
    """Return the top ``k`` catalog cities by fraud amount, keeping same-named cities in different provinces separate."""
    city_totals = (
        transactions.where(IS_FRAUD)
        .groupBy(CITIES.id)
        .agg(*aliased_columns(fraud_amount=_TOTAL_AMOUNT, fraud_count="count(*)"))
    )
    labelled = _join_catalog_label(
        _join_catalog_label(city_totals, catalogs, CITIES, "city"),
        catalogs,
        PROVINCES,
        "department",
    )
    ranked = top_k(labelled, k, "fraud_amount", "city", CITIES.id)
    return ranked.select(
        CITIES.id, "city", "department", "rank", "fraud_amount", "fraud_count"
    )


def top_cities_monthly(
    transactions: DataFrame, catalogs: Catalogs, k: int = 3
) -> DataFrame:
    """Return monthly fraud amounts for the top ``k`` cities by total fraud amount over the whole period."""
    by_city_month = transactions.where(IS_FRAUD).groupBy(
        CITIES.id, *aliased_columns(month=format_month("fecha_transaccion"))
    )
    city_totals = (
        by_city_month.agg(*aliased_columns(fraud_amount=_TOTAL_AMOUNT))
        .groupBy(CITIES.id)
        .agg(
            *aliased_columns(
                overall="sum(fraud_amount)",
                months="collect_list(struct(month, fraud_amount))",
            )
        )
    )
    ranked = top_k(
        _join_catalog_label(city_totals, catalogs, CITIES, "city"),
        k,
        "overall",
        "city",
        CITIES.id,
    )
    return ranked.selectExpr("*", "inline(months)").select(
        CITIES.id, "month", "city", "rank", "fraud_amount"
    )


def forecast_monthly_fraud(transactions: DataFrame) -> DataFrame:
    """Fit a linear trend to each city's monthly fraud amount and forecast one month ahead.

    All cities use the same range, from the first to the last month with any fraud; a city's months
    without fraud count as 0.
    """
    month_index = "year(fecha_transaccion) * 12 + month(fecha_transaccion) - 1"
    city_totals = (
        derive_columns(transactions.where(IS_FRAUD), month=month_index)
        .groupBy(CITIES.id)
        .agg(
            *aliased_columns(
                plain=_TOTAL_AMOUNT,
                weighted=total("month * monto_transaccion"),
                first="min(month)",
                last="max(month)",
            )
        )
    )
    with_month_range = derive_columns(
        city_totals, first="min(first) OVER ()", next="max(last) OVER () + 1"
    )
    with_slope = derive_columns(
        with_month_range,
        slope=trend_slope("(weighted - first * plain)", "plain", "(next - first)"),
    )
    intercept_expr = trend_intercept("slope", "plain", "(next - first)")
    return with_slope.select(
        CITIES.id,
        *aliased_columns(
            month_count="next - first",
            slope="slope",
            intercept=intercept_expr,
            forecast_month=format_month(
                "make_date(next div 12, pmod(next, 12) + 1, 1)"
            ),
            forecast_amount=f"{intercept_expr} + slope * (next - first)",
        ),
    )


def territory_fraud_rollup(transactions: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Roll up fraud metrics and exact distinct card counts by city, province and country, with a grand total."""
    city_card_totals = transactions.groupBy(CITIES.id, "numero_enmascarado").agg(
        *aliased_columns(rows="count(*)", frauds=FRAUD_COUNT, lost=fraud_amount())
    )
    with_geography = city_card_totals.join(catalogs[CITIES], CITIES.id).join(
        catalogs[PROVINCES], PROVINCES.id
    )
    rollup_columns = ("country", PROVINCES.id, CITIES.id)
    measures = {
        "tx_count": "sum(rows)",
        "card_count": "count(DISTINCT numero_enmascarado)",
        "fraud_count": "sum(frauds)",
        "fraud_amount": "sum(lost)",
    }
    level_expr = (
        "array('city', 'department', 'country', 'total')[bit_count(grouping_id())]"
    )
    rolled_up = (
        derive_columns(with_geography, country=coalesce_unknown("pais"))
        .rollup(*rollup_columns)
        .agg(*aliased_columns(level=level_expr, **measures))
    )
    return derive_columns(
        rolled_up.select("level", *rollup_columns, *measures),
        fraud_rate_pct=_FRAUD_RATE,
    )


def financial_cube(transactions: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Build a cube of financial measures by quarter, card tier and channel; a null dimension means "all".

    Subtotals are computed from the finest-grain aggregates, so each transaction is aggregated only once.
    """
    base_aggregates = transactions.groupBy(
        CARD_TIERS.id,
        *aliased_columns(
            quarter=format_quarter("fecha_transaccion"),
            channel=coalesce_unknown("canal_transaccion"),
        ),
    ).agg(
        *aliased_columns(
            tx_count="count(*)",
            **{name: total(column) for name, column in CUBE_MEASURES.items()},
        )
    )
    labelled = derive_columns(
        _join_catalog_label(base_aggregates, catalogs, CARD_TIERS, "tier"),
        tier=coalesce_unknown("tier"),
    )
    sum_exprs = {name: f"sum({name})" for name in ("tx_count", *CUBE_MEASURES)}
    return labelled.cube("quarter", "tier", "channel").agg(
        *aliased_columns(**sum_exprs)
    )
