"""Parsing of mixed-format dates and formatting of reporting periods."""

from __future__ import annotations

from collections.abc import Sequence

from cardmart.functions.sql import literal
from cardmart.functions.text import WHITESPACE, match_key
from cardmart.rules import DATE_FORMATS, Rules

# Years 1678 to 2261. This also bounds the size of every table keyed by day, month or quarter.
_YEAR_PATTERN = (
    "(?:2[01][0-9]{2}|1[7-9][0-9]{2}|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"
)
_SEPARATED_FIELD_PATTERNS = {
    "Y": _YEAR_PATTERN,
    "M": "(?:1[0-2]|0?[1-9])",
    "D": "(?:[12][0-9]|3[01]|0?[1-9])",
}
_PADDED_FIELD_PATTERNS = {
    "Y": _YEAR_PATTERN,
    "M": "(?:1[0-2]|0[1-9])",
    "D": "(?:[12][0-9]|3[01]|0[1-9])",
}
_NON_DATE_PATTERNS = {
    "H": "(?:2[0-3]|[01]?[0-9]):[0-5]?[0-9]:[0-5]?[0-9]",
    " ": f"{WHITESPACE}++",
}

# Month names and abbreviations in Spanish and English.
MONTH_NAMES = (
    ("enero", "ene", "january", "jan"),
    ("febrero", "february", "feb"),
    ("marzo", "march", "mar"),
    ("abril", "abr", "april", "apr"),
    ("mayo", "may"),
    ("junio", "june", "jun"),
    ("julio", "july", "jul"),
    ("agosto", "ago", "august", "aug"),
    ("septiembre", "setiembre", "september", "sept", "sep", "set"),
    ("octubre", "october", "oct"),
    ("noviembre", "november", "nov"),
    ("diciembre", "dic", "december", "dec"),
)

# Tokens ignored in free-form dates: weekdays, articles, prepositions and ordinal suffixes.
DATE_STOP_WORDS = (
    *("lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"),
    *("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"),
    *("mon", "tue", "wed", "thu", "fri", "sat", "sun"),
    *("el", "de", "del", "the", "of"),
    *("st", "nd", "rd", "th", "ro", "º", "°"),
)

_TIME_PATTERN = r"[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?"
_TRAILING_TIME = (
    rf"[ t]{_TIME_PATTERN}(?: ?[ap]\.? ?m\.?)?(?: ?(?:z|utc|gmt|[+-][0-9:]+))?$"
)
_FREE_FORM_LAYOUTS = ("D #M Y", "#M D Y", "Y #M D", "D M Y", "M D Y", "Y M D")


def _build_rewrite_rule(formats: Sequence[str]) -> tuple[str, str]:
    """Build one regex for all formats and the replacement that rewrites a match as year-month-day.

    Capture groups of unmatched formats are empty, so the replacement concatenates them all. Input that
    fits no format matches a catch-all with every group empty, which yields an invalid date, so a single
    pass handles any input.
    """
    alternatives, fields = [], []
    for date_format in formats:
        field_order = [
            symbol for symbol in date_format if symbol in _PADDED_FIELD_PATTERNS
        ]
        if sorted(field_order) != sorted(_PADDED_FIELD_PATTERNS):
            raise ValueError(
                f"A date layout needs Y, M and D once each: {date_format!r}"
            )
        field_patterns = (
            _PADDED_FIELD_PATTERNS
            if "".join(field_order) in date_format
            else _SEPARATED_FIELD_PATTERNS
        )
        symbol_patterns = {
            **_NON_DATE_PATTERNS,
            **{symbol: f"({pattern})" for symbol, pattern in field_patterns.items()},
        }
        alternatives.append(
            "".join(
                symbol_patterns.get(symbol, rf"\Q{symbol}\E") for symbol in date_format
            )
        )
        fields += field_order
    group_refs = [
        "".join(
            f"${group}" for group, symbol in enumerate(fields, 1) if symbol == field
        )
        for field in "YMD"
    ]
    return (
        rf"^(?:{WHITESPACE}*+(?:{'|'.join(alternatives)}){WHITESPACE}*+\z|(?s:.*+))",
        "-".join(group_refs),
    )


def parse_date(text: str, formats: Sequence[str] = DATE_FORMATS) -> str:
    """Parse a date with the first format that matches the whole string; null if none does or the date is invalid.

    The format is selected by regex because Spark's date parsers throw and catch an exception for
    every format that fails.
    """
    pattern, replacement = map(literal, _build_rewrite_rule(formats))
    normalized = f"regexp_replace({text}, {pattern}, {replacement})"
    if formats[0] == "Y-M-D":
        normalized = rf"if({text} RLIKE r'^{_YEAR_PATTERN}-[01][0-9]-[0-3][0-9]\z', {text}, {normalized})"
    return f"try_cast({normalized} AS date)"


def _expand_two_digit_year(text: str, max_year: int) -> str:
    """Expand a two-digit year that follows two other numbers to the latest matching year up to ``max_year``."""
    century, cutoff = divmod(max_year, 100)
    for prefix, year_pattern in (
        (century, "|".join(f"{year:02}" for year in range(cutoff + 1))),
        (century - 1, r"\d\d"),
    ):
        text = rf"regexp_replace({text}, r'^(\D*+(?:\d\d?+\D++){{2}})({year_pattern}) *$', r'$1\{prefix}$2')"
    return text


def parse_free_form_date(
    text: str, formats: Sequence[str] = DATE_FORMATS, last_short_year: int | None = None
) -> str:
    """Parse a date with month names, dot or space separators, a weekday or a time of day; null if unparseable.

    Handles ``30 de abril de 2024``, ``May 8th, 2024``, ``8-ene-2025`` and ``10.03.2025 2:30 pm``.
    Day, month and year are all required. A two-digit year must come last, and is parsed only if
    ``last_short_year`` sets the latest year it can represent.
    """
    normalized = f"regexp_replace({match_key(text)}, r'{_TRAILING_TIME}', '')"
    for month, names in enumerate(MONTH_NAMES, 1):
        normalized = f"regexp_replace({normalized}, '[-/]?(?<![a-z])(?:{'|'.join(names)})(?![a-z])[.]?[-/]?', ' #{month} ')"
    normalized = f"regexp_replace({normalized}, '[.,]|(?<![a-z])(?:{'|'.join(DATE_STOP_WORDS)})(?![a-z])', ' ')"
    normalized = (
        _expand_two_digit_year(normalized, last_short_year)
        if last_short_year
        else normalized
    )
    return f"if({text} RLIKE '[0-9]{{2}}', {parse_date(normalized, (*_FREE_FORM_LAYOUTS, *formats))}, NULL)"


def parse_date_with_rules(text: str, rules: Rules) -> str:
    """Parse a date with the formats in ``rules``, falling back to free-form parsing if enabled."""
    strict_date = parse_date(text, rules.date_layouts)
    if not rules.free_form_dates:
        return strict_date
    return f"coalesce({strict_date}, {parse_free_form_date(text, rules.date_layouts, rules.last_short_year)})"


def format_month(date_expr: str) -> str:
    """Format a date as its month, e.g. ``2025-03``."""
    return f"left(cast({date_expr} AS string), 7)"


def format_quarter(date_expr: str) -> str:
    """Format a date as its quarter, e.g. ``2025Q1``."""
    return f"concat(year({date_expr}), 'Q', quarter({date_expr}))"
