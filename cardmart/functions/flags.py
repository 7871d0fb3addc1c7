"""Fraud flag parsing for the warehouse and for raw-feed reports, which use different rules."""

from __future__ import annotations

from cardmart.functions.numbers import parse_number
from cardmart.functions.sql import string_literals
from cardmart.functions.text import WHITESPACE, match_key

# Normalized flag values (match keys) that the warehouse treats as fraud and as legitimate.
FRAUD_WORDS = ("1", "true", "si", "fraude")
LEGITIMATE_WORDS = ("0", "false", "no", "normal")

# Lowercase flag values that the raw-feed reports treat as fraud.
REPORT_FRAUD_WORDS = ("1", "true", "si", "yes")


def parse_flag(text: str) -> str:
    """Parse a fraud flag: 1 or 0 for a known value, the integer part of any other number, otherwise 0."""
    return f"""CASE
        WHEN lower({text}) IN ({string_literals(LEGITIMATE_WORDS)}) THEN 0
        WHEN {text} = '1' OR {match_key(text)} IN ({string_literals(FRAUD_WORDS)}) THEN 1
        ELSE coalesce(try_cast({parse_number(text)} AS int), 0)
    END"""


def parse_flag_lenient(text: str, *, trim: bool = True) -> str:
    """Parse a fraud flag: 1 for a value in ``REPORT_FRAUD_WORDS``, otherwise 0.

    Matching is case-insensitive but accent-sensitive. Surrounding whitespace is ignored only if ``trim`` is set.
    """
    padding = f"{WHITESPACE}*+" if trim else ""
    return rf"if({text} RLIKE r'^{padding}(?i:{'|'.join(REPORT_FRAUD_WORDS)}){padding}\z', 1, 0)"
