"""Parsing of numbers with currency symbols and mixed decimal and thousands separators."""

from __future__ import annotations

from cardmart.functions.sql import string_literals
from cardmart.functions.text import READER_NULL_MARKERS, trim
from cardmart.schema import EXACT_DECIMAL

_PLAIN_NUMBER = r"^-?[0-9]++\.?[0-9]*+\z"
_COMMA_AFTER_DOTS = r"\.[^.,]*+,[^.]*+\z"
_DOT_AFTER_COMMAS = r",[^.,]*+\.[^,]*+\z"
_SINGLE_DECIMAL_COMMA = r"^[^.,]*+,(?:[^0-9.,-]*+[0-9-]){1,2}[^0-9.,-]*+\z"
_SINGLE_DOT = r"^[^.,]*+\.[^.,]*+\z"
# Only null markers that contain a digit could be misparsed as numbers.
_NULL_MARKERS_WITH_DIGITS = string_literals(
    marker for marker in READER_NULL_MARKERS if any(map(str.isdigit, marker))
)


def parse_number(text: str) -> str:
    """Parse an exact decimal using the warehouse rules; null if missing, unparseable or out of range.

    Characters other than digits, commas, dots and hyphens are ignored. If both a comma and a dot appear,
    the last one is the decimal separator. A single dot is always the decimal separator, and a single
    comma only when followed by one or two digits. Other commas and dots are thousands separators, so
    ``1,234`` is 1234 but ``1.234`` is 1.234.
    """
    has_comma = f"contains({text}, ',')"
    has_dot = f"contains({text}, '.')"
    has_comma_after_dot = f"contains(substring_index({text}, '.', -1), ',')"
    return f"""try_cast(CASE
        WHEN NOT {has_comma} AND {text} RLIKE r'{_PLAIN_NUMBER}' THEN {text}
        WHEN {text} IN ({_NULL_MARKERS_WITH_DIGITS}) THEN NULL
        WHEN {has_comma} AND if({has_dot}, {has_comma_after_dot}, {text} RLIKE r'{_SINGLE_DECIMAL_COMMA}')
            THEN replace(regexp_replace({text}, '[^0-9,-]', ''), ',', '.')
        WHEN {has_dot} AND ({has_comma} OR {text} RLIKE r'{_SINGLE_DOT}') THEN regexp_replace({text}, '[^0-9.-]', '')
        WHEN {text} RLIKE '[0-9]' THEN regexp_replace({text}, '[^0-9-]', '')
    END AS {EXACT_DECIMAL})"""


def parse_number_lenient(text: str) -> str:
    """Parse an exact decimal using the raw-feed report rules; 0 if missing, unparseable or out of range.

    Only dollar signs and spaces are stripped, a comma without a dot is always the decimal separator and
    scientific notation is supported. So ``1,234`` is 1.234, ``1e5`` is 100000 and ``1.234.567`` is 0.
    """
    normalized = f"""CASE
        WHEN {text} RLIKE r'{_COMMA_AFTER_DOTS}' THEN translate({trim(text)}, ',.$ ', '.')
        WHEN {text} RLIKE r'{_DOT_AFTER_COMMAS}' THEN translate({trim(text)}, ',$ ', '')
        ELSE translate({trim(text)}, ',$ ', '.')
    END"""
    # Cap the exponent at four digits: longer ones are very slow to expand and yield 0 anyway, by overflow or rounding.
    decimal_pattern = (
        r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\z"
    )
    numeric_text = f"if({text} RLIKE r'{_PLAIN_NUMBER}', {text}, regexp_substr({normalized}, r'{decimal_pattern}'))"
    return f"coalesce(try_cast({numeric_text} AS {EXACT_DECIMAL}), 0)"
