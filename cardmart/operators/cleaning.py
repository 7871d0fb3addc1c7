"""Cleaning transformations for the warehouse. All are row-level and require no shuffle."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from cardmart.functions.cards import card_digits, mask_card
from cardmart.functions.dates import (
    parse_date,
    parse_free_form_date,
    parse_date_with_rules,
)
from cardmart.functions.flags import parse_flag
from cardmart.functions.numbers import parse_number
from cardmart.functions.sql import derive_columns, look_up
from cardmart.functions.text import is_missing, match_key, normalize_name, clean_text
from cardmart.rules import DEFAULT_RULES, Rules
from cardmart.schema import DATE_COLUMNS, FEED_COLUMNS, NAME_COLUMNS, NUMBER_COLUMNS


def standardize_nulls(
    df: DataFrame, columns: Sequence[str] = FEED_COLUMNS
) -> DataFrame:
    """Convert missing-value placeholders to null and normalize whitespace in all other values."""
    return derive_columns(df, **{column: clean_text(column) for column in columns})


def add_match_keys(df: DataFrame, key_sources: Mapping[str, str]) -> DataFrame:
    """Add normalized match keys. ``key_sources`` maps each new column to its source text column."""
    return derive_columns(
        df, **{key: match_key(column) for key, column in key_sources.items()}
    )


def name_fixes(
    rules: Rules = DEFAULT_RULES, columns: Sequence[str] = NAME_COLUMNS
) -> dict[str, str]:
    """Return an expression for each title-cased name column that applies the corrections in ``rules``."""
    return {
        column: f"coalesce({look_up(column, rules.name_fixes)}, {column})"
        for column in columns
    }


def normalize_names(
    df: DataFrame, rules: Rules = DEFAULT_RULES, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Clean names and fix the capitalisation of those that are all uppercase or all lowercase."""
    return derive_columns(
        derive_columns(df, **{column: normalize_name(column) for column in columns}),
        **name_fixes(rules, columns),
    )


def normalize_dates(
    df: DataFrame, rules: Rules = DEFAULT_RULES, columns: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Parse string columns as dates; unparseable values become null."""
    return derive_columns(
        df, **{column: parse_date_with_rules(column, rules) for column in columns}
    )


def recover_free_form_dates(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per date value that matches no configured format, with its free-form parse result.

    ``recovered_date`` is null if the text contains no valid date. Non-date columns pass through.
    """
    passthrough_columns = [
        column for column in feed.columns if column not in DATE_COLUMNS
    ]
    unpivoted = feed.unpivot(
        passthrough_columns, list(DATE_COLUMNS), "column_name", "raw_value"
    )
    unparsed = unpivoted.where(
        f"{parse_date('raw_value', rules.date_layouts)} IS NULL AND NOT {is_missing('raw_value')}"
    )
    return derive_columns(
        unparsed,
        recovered_date=parse_free_form_date(
            "raw_value", rules.date_layouts, rules.last_short_year
        ),
    )


def normalize_amounts(
    df: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Parse string columns as exact decimals; unparseable values become null."""
    return derive_columns(df, **{column: parse_number(column) for column in columns})


def build_parse_exprs(
    columns: Collection[str], rules: Rules = DEFAULT_RULES
) -> dict[str, str]:
    """Build the expressions that parse the names, dates, numbers, fraud flag and card number of raw records.

    Date and number columns not in ``columns`` are skipped, and ``name_fixes`` must be applied
    afterwards. Despite its name, ``numero_enmascarado`` holds the full card number at this stage,
    because different cards can share their last four digits.
    """
    return {
        **{column: normalize_name(column) for column in NAME_COLUMNS},
        **{
            column: parse_date_with_rules(column, rules)
            for column in DATE_COLUMNS
            if column in columns
        },
        **{
            column: parse_number(column)
            for column in NUMBER_COLUMNS
            if column in columns
        },
        "es_fraude": parse_flag("es_fraude"),
        "numero_enmascarado": card_digits("numero_tarjeta"),
        "comercio_key": match_key("nombre_comercio"),
    }


def mask_card_numbers(df: DataFrame) -> DataFrame:
    """Hide all but the last four digits of ``numero_enmascarado``, if the rows have it."""
    if "numero_enmascarado" not in df.columns:
        return df
    return derive_columns(df, numero_enmascarado=mask_card("numero_enmascarado"))
