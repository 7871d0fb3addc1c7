"""Queries that return the output of each cleaning step, one row per feed record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.analytics.feed_quality import preview_date_recovery
from cardmart.functions.cards import card_digits, mask_card
from cardmart.functions.flags import parse_flag_lenient, parse_flag
from cardmart.functions.sql import derive_columns, aliased_columns
from cardmart.inputs import Inputs
from cardmart.operators import cleaning, lenient, lookups, measures
from cardmart.schema import (
    DATE_COLUMNS,
    FEED_COLUMNS,
    LABEL_CATALOGS,
    LABEL_COLUMNS,
    NAME_COLUMNS,
    NUMBER_COLUMNS,
)

MATCH_KEYS = {
    "cliente_key": "nombre_cliente",
    "comercio_key": "nombre_comercio",
    "departamento_key": "departamento",
    "ciudad_key": "ciudad",
}


def _read_feed_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Inputs.from_folder(spark, data_dir).feed.selectExpr("id_registro", *columns)


def standardize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert missing values to null and normalize whitespace in all 31 columns."""
    return cleaning.standardize_nulls(
        _read_feed_columns(spark, data_dir, *FEED_COLUMNS)
    )


def add_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive match keys for names and locations that ignore case, accents and whitespace."""
    return cleaning.add_match_keys(
        _read_feed_columns(spark, data_dir, *MATCH_KEYS.values()), MATCH_KEYS
    ).drop(*MATCH_KEYS.values())


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the capitalization of customer and merchant names."""
    return cleaning.normalize_names(_read_feed_columns(spark, data_dir, *NAME_COLUMNS))


def canonicalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variants and abbreviations in the ten label columns to their configured canonical labels."""
    inputs = Inputs.from_folder(spark, data_dir)
    return lookups.canonicalize_categories(
        inputs.feed.selectExpr("id_registro", *LABEL_COLUMNS), inputs.catalogs
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four date columns from their mixed formats."""
    return cleaning.normalize_dates(_read_feed_columns(spark, data_dir, *DATE_COLUMNS))


def recover_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date value that matches no configured format, with the date recovered by free-form parsing."""
    return preview_date_recovery(Inputs.from_folder(spark, data_dir))


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 13 numeric columns, handling currency symbols and mixed decimal and thousands separators."""
    return cleaning.normalize_amounts(
        _read_feed_columns(spark, data_dir, *NUMBER_COLUMNS)
    )


def normalize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fraud flag under the warehouse, executive report and KPI rules, one column each."""
    flag_columns = aliased_columns(
        es_fraude=parse_flag("es_fraude"),
        report_flag=parse_flag_lenient("es_fraude"),
        kpi_flag=parse_flag_lenient("es_fraude", trim=False),
    )
    return _read_feed_columns(spark, data_dir, "es_fraude").select(
        "id_registro", *flag_columns
    )


def mask_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card number's digits and a masked version that shows only the last four."""
    digits_df = _read_feed_columns(
        spark, data_dir, f"{card_digits('numero_tarjeta')} AS card_digits"
    )
    return derive_columns(digits_df, card_masked=mask_card("card_digits"))


def derive_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing tax, balances, installments and points, and compute the total and minimum payment."""
    integer_columns = ("cuotas", "puntos_generados", "score_crediticio")
    return measures.derive_measures(normalize_amounts(spark, data_dir)).selectExpr(
        "id_registro",
        "interes_generado",
        "descuento_aplicado",
        "cashback",
        "saldo_anterior",
        "impuesto",
        "saldo_posterior",
        *measures.ALWAYS_COMPUTED,
        *(
            f"{measures.cast_to_stored_type(column)} AS {column}"
            for column in integer_columns
        ),
    )


def lenient_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed with the lenient rules used by the raw-feed reports, adding month and quarter."""
    cleaned_df = lenient.from_raw_feed(Inputs.from_folder(spark, data_dir).feed)
    return cleaned_df.selectExpr(
        "id_registro",
        *lenient.REPORT_LABEL_COLUMNS,
        *lenient.REPORT_NUMERIC_COLUMNS,
        "month",
        "quarter",
    )


def resolve_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each record's catalog ids, returning null for unmatched labels."""
    inputs = Inputs.from_folder(spark, data_dir)
    labels_df = inputs.feed.selectExpr(
        "id_registro",
        "fecha_transaccion",
        *(catalog.feed_column for catalog in LABEL_CATALOGS),
    )
    parsed_df = cleaning.normalize_dates(labels_df, columns=["fecha_transaccion"])
    return lookups.resolve_catalog_keys(parsed_df, inputs.catalogs).selectExpr(
        "id_registro",
        "id_estado_civil",
        "id_profesion",
        "id_categoria_tarjeta",
        "id_categoria_comercio",
        "trimestre_numero",
        "id_trimestre",
        "id_ciudad",
    )


def accepted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed, catalog-resolved transactions used to build the warehouse."""
    return Inputs.from_folder(spark, data_dir).accepted()
