"""Executive fraud, demographic, territorial and financial reports.

All reports take report rows from ``operators.lenient``, so they run on both the raw feed and the
warehouse. Each report pre-aggregates the columns it needs in a single scan and builds its sections
from the result. Counts refer to transactions, not customers, and include every transaction status.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from cardmart.functions.aggregates import (
    IS_FRAUD,
    fraud_amount,
    percent,
    ratio,
    records,
    total,
)
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.operators.numbering import number_rows
from cardmart.operators.summaries import top_k, with_grand_total
from cardmart.scratch import materialize

BREAKDOWN_COLUMNS = (
    "canal_transaccion",
    "categoria_comercio",
    "profesion",
    "genero",
    "departamento",
    "ciudad",
    "categoria_tarjeta",
    "nombre_comercio",
)

_MEAN_INCOME = ratio(
    total("ingresos_mensuales", 6), records("ingresos_mensuales IS NOT NULL")
)


def _aggregate_by(rows: DataFrame, column: str, **measures: str) -> DataFrame:
    return rows.groupBy(*aliased_columns(label=column)).agg(
        *aliased_columns(**measures)
    )


def _materialize_aggregates(
    rows: DataFrame, group_exprs: Mapping[str, str], *amount_columns: str
) -> DataFrame:
    """Pre-aggregate report rows by ``group_exprs`` and materialize the small result."""
    sum_exprs = {
        column: f"sum(cast({column} AS decimal(38,8)))" for column in amount_columns
    }
    return materialize(
        rows.groupBy(*aliased_columns(**group_exprs)).agg(
            *aliased_columns(records=records(), **sum_exprs)
        )
    )


def _union_sections(**sections: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS section", "*") for name, df in sections.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def fraud_summary(rows: DataFrame) -> DataFrame:
    """Return a single row with the transaction count, fraud count, fraud rate and fraud amount."""
    fraud_count = records(IS_FRAUD)
    fraud_rate = percent(fraud_count, records())
    measures = aliased_columns(
        tx_count=records(),
        fraud_count=fraud_count,
        fraud_rate_pct=fraud_rate,
        fraud_amount=fraud_amount(6),
    )
    return rows.select(*measures)


def fraud_shares(rows: DataFrame, column: str) -> DataFrame:
    """Return the fraud count and share of all frauds for each value of ``column``."""
    counts = with_grand_total(
        _aggregate_by(rows.where(IS_FRAUD), column, fraud_count=records()),
        "fraud_count",
        "base_count",
    )
    return derive_columns(counts, pct=percent("fraud_count", "base_count"))


def activity_by_profession(rows: DataFrame) -> DataFrame:
    """Count transactions by profession."""
    return _aggregate_by(rows, "profesion", tx_count=records())


def income_by_gender(rows: DataFrame) -> DataFrame:
    """Compute mean monthly income by gender, averaged over transactions."""
    return _aggregate_by(rows, "genero", tx_count=records(), avg_income=_MEAN_INCOME)


def activity_by_department(rows: DataFrame, k: int | None = None) -> DataFrame:
    """Rank provinces by transaction count, keeping only the top ``k`` if given.

    Raw labels are free text with unbounded cardinality, so the full ranking avoids a single-partition window.
    """
    counts = _aggregate_by(rows, "departamento", tx_count=records())
    if k is None:
        ranked = number_rows(
            derive_columns(counts, fewness="-tx_count"), ["fewness", "label"], "rank"
        )
    else:
        ranked = top_k(counts, k, "tx_count", "label")
    return ranked.selectExpr("label", "int(rank) AS rank", "tx_count")


def top_cities_by_volume(rows: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cities by transaction count, each with its share of the top-``k`` total."""
    top_cities = top_k(
        _aggregate_by(rows, "ciudad", tx_count=records()), k, "tx_count", "label"
    )
    return derive_columns(
        top_cities, share_pct=percent("tx_count", "sum(tx_count) OVER ()")
    )


def financial_totals(rows: DataFrame) -> DataFrame:
    """Return a single row with the total amount, commission and tax."""
    commission_expr = f"double({total('comision', 8)})"
    return rows.select(
        *aliased_columns(
            total_amount=total("monto_total", 6),
            total_commission=commission_expr,
            total_tax=total("impuesto", 6),
        )
    )


def amount_by_card_tier(rows: DataFrame) -> DataFrame:
    """Compute the total amount by card tier."""
    return _aggregate_by(
        rows, "categoria_tarjeta", total_amount=total("monto_total", 6)
    )


def fraud_report(rows: DataFrame) -> DataFrame:
    """Report the overall fraud rate and fraud counts by channel and by merchant category."""
    fraud_only_labels = {
        column: f"if({IS_FRAUD}, {column}, NULL)"
        for column in ("canal_transaccion", "categoria_comercio")
    }
    rows = _materialize_aggregates(
        rows, {"es_fraude": "es_fraude", **fraud_only_labels}
    )
    summary = rows.select(
        *aliased_columns(
            label="'Total'", fraud_count=records(IS_FRAUD), base_count=records()
        )
    )
    return _union_sections(
        summary=derive_columns(summary, pct=percent("fraud_count", "base_count")),
        channel=fraud_shares(rows, "canal_transaccion"),
        category=fraud_shares(rows, "categoria_comercio"),
    )


def demographic_report(rows: DataFrame) -> DataFrame:
    """Report transaction counts by profession and mean income by gender."""
    group_exprs = {
        "profesion": "profesion",
        "genero": "genero",
        "has_income": "ingresos_mensuales IS NOT NULL",
    }
    rows = _materialize_aggregates(rows, group_exprs, "ingresos_mensuales")
    return _union_sections(
        profession=activity_by_profession(rows), gender=income_by_gender(rows)
    )


def territorial_report(rows: DataFrame) -> DataFrame:
    """Report transaction counts for every province and for the top five cities."""
    rows = _materialize_aggregates(
        rows, {"departamento": "departamento", "ciudad": "ciudad"}
    )
    return _union_sections(
        department=activity_by_department(rows), city=top_cities_by_volume(rows)
    )


def financial_report(rows: DataFrame) -> DataFrame:
    """Report the total amount, commission and tax, and the amount by card tier."""
    rows = _materialize_aggregates(
        rows,
        {"categoria_tarjeta": "categoria_tarjeta"},
        "monto_total",
        "comision",
        "impuesto",
    )
    return _union_sections(
        summary=financial_totals(rows).selectExpr("'Total' AS label", "*"),
        tier=amount_by_card_tier(rows),
    )


def breakdowns(rows: DataFrame) -> DataFrame:
    """Aggregate the executive report measures by each of ``BREAKDOWN_COLUMNS`` in a single pass."""
    measure_columns = [
        "records",
        "es_fraude",
        "monto_transaccion",
        "monto_total",
        "impuesto",
        "ingresos_mensuales",
    ]
    return (
        rows.unpivot(measure_columns, list(BREAKDOWN_COLUMNS), "section", "label")
        .groupBy("section", "label")
        .agg(
            *aliased_columns(
                tx_count=records(),
                fraud_count=records(IS_FRAUD),
                fraud_amount=fraud_amount(),
                total_amount=total("monto_total"),
                total_tax=total("impuesto"),
                avg_income=_MEAN_INCOME,
            )
        )
    )


REPORTS = {
    "fraud": fraud_report,
    "demographic": demographic_report,
    "territorial": territorial_report,
    "financial": financial_report,
}
