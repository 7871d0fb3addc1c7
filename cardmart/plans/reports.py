"""Write the executive reports and the fraud KPI tables to a folder, from the raw feed or the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardmart.analytics.executive import REPORTS, fraud_summary
from cardmart.analytics.kpis import KPI_TABLES, LABELS, preaggregate_kpi_rows
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.functions.text import coalesce_unknown
from cardmart.inputs import Inputs
from cardmart.operators import lenient
from cardmart.operators.dimensions import flatten
from cardmart.rules import DEFAULT_RULES, Rules
from cardmart.schema import CARD_TIERS, CITIES, MERCHANT_KEY_COLUMNS
from cardmart.scratch import materialize
from cardmart.session import run_concurrently
from cardmart.sources.feed import read_feed
from cardmart.sources.parquet import write_table
from cardmart.sources.warehouse import Warehouse

_HEADLINE_TABLE = "kpi_headline"
_ROW_COUNT_COLUMNS = {
    "kpi_cities": "city_rows",
    "kpi_quarters": "quarter_rows",
    "kpi_card_tiers": "tier_rows",
    "kpi_merchants": "merchant_rows",
    "kpi_months": "month_rows",
}


def read_feed_report_rows(
    spark: SparkSession,
    path: str,
    rules: Rules = DEFAULT_RULES,
    *,
    for_kpis: bool = False,
) -> DataFrame:
    """Read report rows from a raw feed table or a CSV with a header. ``for_kpis`` leaves the fraud flag untrimmed.

    Reports have no quarantine, so a CSV record with extra fields fails the job.
    """
    feed_df = read_feed(spark, path, lenient.LEGACY_COLUMNS)
    return lenient.from_raw_feed(feed_df, rules, trim_flag=not for_kpis)


def read_warehouse_report_rows(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES, years: Collection[int] = ()
) -> DataFrame:
    """Read report rows from the warehouse, optionally filtered by year. The joins are materialized once for all reports."""
    transactions_df = flatten(
        warehouse.of_years(years) if years else warehouse.snapshot()
    )
    return lenient.from_warehouse(
        materialize(transactions_df.select(*lenient.REPORT_INPUTS)), rules
    )


def build_validated_kpi_rows(inputs: Inputs) -> DataFrame:
    """Build the KPI rows that a warehouse loaded from this feed would produce, without running the load.

    Transactions are pre-aggregated by id and then joined to the catalog labels. Each merchant takes
    the spelling used in its first transaction.
    """
    group_keys = [CITIES.id, CARD_TIERS.id, *MERCHANT_KEY_COLUMNS]
    transactions_df = materialize(
        inputs.transactions(CARD_TIERS.id, "nombre_comercio").drop("numero_enmascarado")
    )
    merchant_names_df = transactions_df.groupBy(*MERCHANT_KEY_COLUMNS).agg(
        *aliased_columns(nombre_comercio="min_by(nombre_comercio, id_registro)")
    )
    aggregated_df = preaggregate_kpi_rows(
        lenient.from_warehouse(transactions_df), group_keys
    ).join(merchant_names_df, list(MERCHANT_KEY_COLUMNS), "left")
    for catalog in (CITIES, CARD_TIERS):
        labels_df = inputs.catalogs[catalog].selectExpr(
            catalog.id, f"{catalog.label} AS {catalog.feed_column}"
        )
        aggregated_df = aggregated_df.join(labels_df, catalog.id, "left")
    return derive_columns(
        aggregated_df, **{label: coalesce_unknown(label) for label in LABELS}
    )


def _write_reports(
    df: DataFrame, output_dir: str, builders: Mapping[str, Callable]
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        return write_table(builders[name](df), output_dir, name)

    return dict(
        zip(
            builders,
            run_concurrently(
                df.sparkSession, (partial(write_report, name) for name in builders)
            ),
        )
    )


def write_executive_reports(
    df: DataFrame, output_dir: str, only: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Write the four executive reports, or those listed in ``only``, in overwrite mode and return them by name."""
    return _write_reports(
        df, output_dir, {name: REPORTS[name] for name in only or REPORTS}
    )


def write_kpi_tables(df: DataFrame, output_dir: str) -> DataFrame:
    """Write the five KPI tables and the headline metrics, overwriting existing output.

    Returns a single row with the headline metrics and the row count of each table.
    """
    written_tables = _write_reports(
        materialize(preaggregate_kpi_rows(df)),
        output_dir,
        {_HEADLINE_TABLE: fraud_summary, **KPI_TABLES},
    )
    row_counts = {
        column: written_tables[name].selectExpr("count(*)").scalar()
        for name, column in _ROW_COUNT_COLUMNS.items()
    }
    return written_tables[_HEADLINE_TABLE].withColumns(row_counts)
