"""Pre-tokenization regexes with character classes that match consistently across machines.

The set of letters depends on the Unicode version, and splitting a word differently changes its token
ids. Character classes are therefore expanded to explicit ranges for Unicode 16.0, which tiktoken uses.
"""

from __future__ import annotations

import functools
import itertools
import logging
import re
import unicodedata
from collections.abc import Callable

from cardmart.errors import LayoutError

# Letters and numbers added in Unicode 15.1 and 16.0, which may be missing from Python's ``unicodedata``.
_RECENT_UNICODE_RANGES = {
    "L": """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
        11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
        2EBF0-2EE5D""",
    "N": "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}
_UNICODE_VERSION = "16.0.0"
# There are no letters or numbers above this code point.
_MAX_CODE_POINT = 0x323AF
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_ESCAPE = re.compile(r"\\[pP]\{\w+\}|\\.")
_CLASS_OR_ESCAPE = re.compile(rf"\[(?:\\.|[^\\\]])*\]|{_ESCAPE.pattern}")
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")

log = logging.getLogger(__name__)


@functools.cache
def _get_category_ranges(category: str, last: int) -> str:
    """Return the character class ranges, without brackets, for a Unicode general category up to code point ``last``."""
    code_points = {
        code_point
        for code_point in range(last + 1)
        if unicodedata.category(chr(code_point))[0] == category
    }
    for bounds in (
        hex_range.split("-") for hex_range in _RECENT_UNICODE_RANGES[category].split()
    ):
        code_points.update(
            range(int(bounds[0], 16), min(int(bounds[-1], 16), last) + 1)
        )
    runs = (
        list(run)
        for _, run in itertools.groupby(
            enumerate(sorted(code_points)), lambda pair: pair[1] - pair[0]
        )
    )
    return "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in runs)


def _compile_expanded_pattern(pattern: str, last: int) -> re.Pattern:
    class_ranges = {
        r"\p{L}": _get_category_ranges("L", last),
        r"\p{N}": _get_category_ranges("N", last),
        r"\s": _WHITE_SPACE,
    }
    standalone_classes = {
        escape: f"[{ranges}]" for escape, ranges in class_ranges.items()
    } | {r"\S": f"[^{_WHITE_SPACE}]"}

    def expand_escapes(match: re.Match) -> str:
        return standalone_classes.get(match[0]) or _ESCAPE.sub(
            lambda escape: class_ranges.get(escape[0], escape[0]), match[0]
        )

    try:
        return re.compile(_CLASS_OR_ESCAPE.sub(expand_escapes, pattern))
    except re.error as exc:
        raise LayoutError(
            rf"A split pattern may use no properties but \p{{L}} and \p{{N}}: {exc.msg}"
        ) from exc


@functools.cache
def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern``, which must not contain capturing groups."""
    if unicodedata.unidata_version > _UNICODE_VERSION:
        log.warning(
            "Letters newer than Unicode %s will get other token ids under this Python.",
            _UNICODE_VERSION,
        )
    # Ranges outside the Basic Multilingual Plane (BMP) are scanned linearly, so BMP-only texts use a faster regex.
    bmp_regex = _compile_expanded_pattern(pattern, 0xFFFF)
    full_regex = _compile_expanded_pattern(pattern, _MAX_CODE_POINT)
    return lambda text: (
        bmp_regex if text.isascii() or not _NON_BMP_CHAR.search(text) else full_regex
    ).findall(text)
