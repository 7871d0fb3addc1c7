"""Case and accent folding for text comparison.

Spark has no function for Unicode normalization, so the canonical decompositions are taken from
Python's Unicode database and applied with built-in expressions.
"""

from __future__ import annotations

import functools
import unicodedata

from cardmart.functions.sql import nested_literal

# Highest code point with a canonical decomposition.
_LAST_DECOMPOSABLE = 0x2FA1D
# End of Latin-1, which covers Spanish and related languages and contains no combining marks.
_LAST_LATIN = "ÿ"

# A Hangul syllable's code point encodes its leading consonant, vowel and optional trailing consonant.
_FIRST_SYLLABLE, _LAST_SYLLABLE = "가", "힣"
_LEADS, _VOWELS, _TAILS = (
    "".join(map(chr, range(start, start + count)))
    for start, count in ((0x1100, 19), (0x1161, 21), (0x11A8, 27))
)


@functools.cache
def _build_unaccent_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Map each decomposable character to its NFD form without nonspacing marks.

    Returns two maps: one for single-character results and one for results of any other length.
    Hangul syllables are excluded because they are decomposed arithmetically.
    """
    single_char_map, expansion_map = {}, {}
    for character in map(chr, range(_LAST_DECOMPOSABLE + 1)):
        if (
            not unicodedata.is_normalized("NFD", character)
            and not _FIRST_SYLLABLE <= character <= _LAST_SYLLABLE
        ):
            decomposed = unicodedata.normalize("NFD", character)
            unaccented = "".join(
                part for part in decomposed if unicodedata.category(part) != "Mn"
            )
            (single_char_map if len(unaccented) == 1 else expansion_map)[
                character
            ] = unaccented
    return single_char_map, expansion_map


def _decompose_syllables(text: str) -> str:
    """Decompose Hangul syllables and two-part vowel signs."""
    syllable_index = f"(ascii(letter) - {ord(_FIRST_SYLLABLE)})"
    tail_count = len(_TAILS) + 1
    jamo = f"""concat(
        substr('{_LEADS}', int({syllable_index} DIV {len(_VOWELS) * tail_count}) + 1, 1),
        substr('{_VOWELS}', int({syllable_index} DIV {tail_count}) % {len(_VOWELS)} + 1, 1),
        trim(substr(' {_TAILS}', {syllable_index} % {tail_count} + 1, 1)))"""
    lookup_expr = f"coalesce({nested_literal(_build_unaccent_maps()[1], 'map<string, string>')}[letter], letter)"
    decomposed = f"if(letter >= '{_FIRST_SYLLABLE}' AND letter <= '{_LAST_SYLLABLE}', {jamo}, {lookup_expr})"
    return f"array_join(transform(split({text}, ''), letter -> {decomposed}), '')"


def _translate_chars(text: str, char_map: dict[str, str]) -> str:
    return f"translate({text}, '{''.join(char_map)}', '{''.join(char_map.values())}')"


def fold_case_and_accents(text: str, letters: str | None = None) -> str:
    """Apply canonical decomposition, strip nonspacing marks and convert to lowercase.

    Unlike Unicode NFD, this does not reorder the few spacing marks that have a combining class.

    Args:
        letters: A cheaper expression with the same letters as ``text``, used in the fast-path checks
            that let plain text skip the lookup tables.
    """
    (single_char_map, expansion_map), letters = _build_unaccent_maps(), letters or text
    needs_expanding = f"{letters} RLIKE '[{_FIRST_SYLLABLE}-{_LAST_SYLLABLE}{''.join(expansion_map)}]'"
    expanded = f"if({needs_expanding}, {_decompose_syllables(text)}, {text})"
    latin_map = {
        character: base
        for character, base in single_char_map.items()
        if character <= _LAST_LATIN
    }
    unaccented = rf"""CASE
        WHEN octet_length({letters}) = length({letters}) THEN {text}
        WHEN {letters} RLIKE r'^[\x00-{_LAST_LATIN}]*+\z' THEN {_translate_chars(text, latin_map)}
        ELSE regexp_replace({_translate_chars(expanded, single_char_map)}, r'\p{{Mn}}', '')
    END"""
    # In a Turkish locale, ``lower`` would map a capital I to a dotless i.
    return f"lower(replace({unaccented}, 'I', 'i'))"
