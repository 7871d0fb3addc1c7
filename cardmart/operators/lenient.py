"""Build report input rows from the raw feed or from the warehouse.

Reports on the raw feed use more lenient rules than the warehouse. They reject no records, treat invalid
numbers as 0 and compare labels accent-sensitively, so they are available minutes after a delivery,
but their figures differ from the warehouse's. ``analytics.feed_quality`` explains the difference.

The ``records`` column is the number of transactions that a report row represents; it is 1 until
``kpis.preaggregate_kpi_rows`` aggregates the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardmart.functions.dates import format_month, format_quarter, parse_date_with_rules
from cardmart.functions.flags import parse_flag_lenient
from cardmart.functions.numbers import parse_number_lenient
from cardmart.functions.sql import derive_columns
from cardmart.functions.text import clean_label_lenient, coalesce_unknown
from cardmart.rules import DEFAULT_RULES, Rules

REPORT_LABEL_COLUMNS = (
    "genero",
    "estado_civil",
    "profesion",
    "categoria_tarjeta",
    "nombre_comercio",
    "categoria_comercio",
    "departamento",
    "ciudad",
    "canal_transaccion",
)
REPORT_NUMERIC_COLUMNS = ("monto_transaccion", "impuesto", "ingresos_mensuales")
REPORT_INPUTS = (
    *REPORT_LABEL_COLUMNS,
    *REPORT_NUMERIC_COLUMNS,
    "monto_total",
    "es_fraude",
    "fecha_transaccion",
)

# Columns present only in files with the legacy schema.
LEGACY_COLUMNS = ("id_transaccion", "monto_total", "comision")

_COMMISSION_TYPE = "decimal(26,8)"


def add_periods(df: DataFrame) -> DataFrame:
    """Add ``month`` and ``quarter`` from the parsed ``fecha_transaccion``; both are null if the date is null."""
    return derive_columns(
        df,
        month=format_month("fecha_transaccion"),
        quarter=format_quarter("fecha_transaccion"),
    )


def _derive_with_default(
    df: DataFrame, column: str, source_expr: str, default_expr: str
) -> DataFrame:
    if column not in df.columns:
        return derive_columns(df, **{column: default_expr})
    presence_flag = f"has_{column}"
    return derive_columns(
        df,
        **{
            column: (
                f"if({presence_flag}, {source_expr}, {default_expr})"
                if presence_flag in df.columns
                else source_expr
            )
        },
    )


def _default_commission(rules: Rules) -> str:
    return f"cast(monto_total * {rules.commission_rate}BD AS {_COMMISSION_TYPE})"


def add_report_defaults(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse the legacy columns, or fill in defaults where the source schema lacks them.

    The total defaults to the amount, the commission to a percentage of the total, and the transaction
    id to the record's index in its file. Blank values do not trigger a default. When rows come from
    several files, ``has_<column>`` indicates whether each row's source file has the column.
    """
    df = _derive_with_default(
        df, "monto_total", parse_number_lenient("monto_total"), "monto_transaccion"
    )
    commission_expr = f"cast({parse_number_lenient('comision')} AS {_COMMISSION_TYPE})"
    df = _derive_with_default(
        df, "comision", commission_expr, _default_commission(rules)
    )
    if "fila_origen" not in df.columns:
        return df
    id_expr = (
        r"bigint(if(id_transaccion RLIKE r'^[0-9]{1,18}\z', id_transaccion, NULL))"
    )
    return _derive_with_default(df, "id_transaccion", id_expr, "fila_origen - 2")


def from_raw_feed(
    feed: DataFrame, rules: Rules = DEFAULT_RULES, *, trim_flag: bool = True
) -> DataFrame:
    """Build report rows from raw records. The fraud KPIs parse the fraud flag with ``trim_flag=False``."""
    cleaned = derive_columns(
        feed,
        **{column: clean_label_lenient(column) for column in REPORT_LABEL_COLUMNS},
        **{column: parse_number_lenient(column) for column in REPORT_NUMERIC_COLUMNS},
        es_fraude=parse_flag_lenient("es_fraude", trim=trim_flag),
        fecha_transaccion=parse_date_with_rules("fecha_transaccion", rules),
        records="1L",
    )
    return add_report_defaults(add_periods(cleaned), rules)


def from_warehouse(transactions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build report rows from the flattened warehouse or from accepted transactions."""
    column_exprs = {
        column: coalesce_unknown(column)
        for column in REPORT_LABEL_COLUMNS
        if column in transactions.columns
    }
    if "monto_total" in transactions.columns:
        column_exprs["comision"] = _default_commission(rules)
    return add_periods(derive_columns(transactions, **column_exprs, records="1L"))
