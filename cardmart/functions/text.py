"""SQL expression builders for missing values, whitespace, match keys and capitalisation."""

from __future__ import annotations

import re

from cardmart.functions.folding import fold_case_and_accents
from cardmart.functions.sql import string_literals
from cardmart.schema import UNKNOWN

# Null markers written by spreadsheet and CSV tools. These require an exact match.
READER_NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "N/A",
    "n/a",
    "NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Missing-value placeholders for the feed and for catalogs, matched regardless of case and padding.
MISSING_WORDS = ("nan", "null", "none", "n/a", "na")
MISSING_CATALOG_WORDS = ("null", "none", "nan")

WHITESPACE = r"\p{IsWhite_Space}"

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{Lt}]"
_SINGLE_CASE = r"^(?:[^\p{IsLowercase}\p{Lt}]*+|[^\p{IsUppercase}\p{Lt}]*+)\z"
_OTHER_NULL_MARKERS = "|".join(
    re.escape(marker)
    for marker in READER_NULL_MARKERS
    if marker and marker.lower() not in MISSING_WORDS
)
_MISSING_VALUE_PATTERN = rf"^(?:{WHITESPACE}*+(?i:{'|'.join(MISSING_WORDS)})?{WHITESPACE}*+|(?=[-#<1])(?:{_OTHER_NULL_MARKERS}))\z"

# Fast path: most values are already clean, and one match against these patterns skips several replacements.
_NORMALIZED_WHITESPACE_PATTERN = r"^\P{IsWhite_Space}++(?: \P{IsWhite_Space}++)*+\z"
_TITLE_CASE_PATTERN = r"^\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)*+\z"


def nullify_markers(text: str) -> str:
    """Replace reader null markers with null and leave other values unchanged."""
    return f"if({text} IN ({string_literals(READER_NULL_MARKERS)}), NULL, {text})"


def is_missing(text: str) -> str:
    """Check whether the text is null, blank, a reader null marker or a missing-value placeholder."""
    return f"coalesce({text} RLIKE r'{_MISSING_VALUE_PATTERN}', true)"


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, r'^{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z', '')"


def _collapse_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, r'{WHITESPACE}++', ' '))"


def clean_text(text: str) -> str:
    """Trim the text and collapse inner whitespace. Missing values become null."""
    return f"""CASE
        WHEN {text} RLIKE r'{_MISSING_VALUE_PATTERN}' THEN NULL
        WHEN {text} RLIKE r'{_NORMALIZED_WHITESPACE_PATTERN}' THEN {text}
        ELSE {_collapse_whitespace(text)}
    END"""


def match_key(text: str) -> str:
    """Build a match key that ignores case, accents and spacing. Missing values become null."""
    return f"if({is_missing(text)}, NULL, {fold_case_and_accents(_collapse_whitespace(text), letters=text)})"


def title_case(text: str) -> str:
    """Capitalise every run of cased letters, so ``d'alba-rey`` becomes ``D'Alba-Rey``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = f"regexp_replace({text}, r'{_CASED}++', ' $0')"
    return f"regexp_replace(initcap({spaced}), r' (?={_CASED})', '')"


def normalize_name(text: str) -> str:
    """Clean a name and title-case it if it is all upper or lower case. Mixed case is assumed intentional."""
    return f"""CASE
        WHEN {text} RLIKE r'{_MISSING_VALUE_PATTERN}' THEN NULL
        WHEN {text} RLIKE r'{_SINGLE_CASE}' THEN {title_case(_collapse_whitespace(text))}
        WHEN {text} RLIKE r'{_NORMALIZED_WHITESPACE_PATTERN}' THEN {text}
        ELSE {_collapse_whitespace(text)}
    END"""


def coalesce_unknown(label: str) -> str:
    """Replace a null label with the ``UNKNOWN`` placeholder used in reports."""
    return f"coalesce({label}, '{UNKNOWN}')"


def clean_label_lenient(text: str) -> str:
    """Trim and title-case a label for raw-feed reports, preserving accents and inner spacing."""
    return f"""CASE
        WHEN {text} IS NULL OR {text} IN ({string_literals(READER_NULL_MARKERS)}) THEN '{UNKNOWN}'
        WHEN {text} RLIKE r'{_TITLE_CASE_PATTERN}' THEN {text}
        ELSE {title_case(trim(text))}
    END"""


def clean_catalog_text(text: str) -> str:
    """Trim a manually maintained catalog value. Blanks and missing-value placeholders become null."""
    missing_pattern = (
        rf"^{WHITESPACE}*+(?i:{'|'.join(MISSING_CATALOG_WORDS)})?{WHITESPACE}*+\z"
    )
    return f"if({text} RLIKE r'{missing_pattern}', NULL, {trim(text)})"
