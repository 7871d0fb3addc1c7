"""Card number normalization and masking."""

from __future__ import annotations

from cardmart.functions.text import is_missing

MASK = "****-****-****-"


def card_digits(text: str) -> str:
    """Extract the ASCII digits of a card number, preserving leading zeros; null if there are none."""
    return rf"""CASE
        WHEN {text} RLIKE r'^[0-9]++\z' THEN {text}
        WHEN {text} RLIKE '[0-9]' AND NOT {is_missing(text)} THEN regexp_replace({text}, '[^0-9]', '')
    END"""


def mask_card(digits: str) -> str:
    """Mask all but the last four digits of a card number; null if it has fewer than four."""
    return f"if(length({digits}) >= 4, concat('{MASK}', right({digits}, 4)), NULL)"
