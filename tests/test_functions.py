"""Test field-level parsing and cleaning expressions on synthetic dirty values."""

import itertools
import random
import re
import unicodedata
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cardmart.functions.cards import card_digits, mask_card
from cardmart.functions.dates import parse_date, parse_free_form_date
from cardmart.functions.flags import parse_flag_lenient, parse_flag
from cardmart.functions.folding import fold_case_and_accents
from cardmart.functions.numbers import parse_number_lenient, parse_number
from cardmart.functions.sql import look_up
from cardmart.functions.text import (
    READER_NULL_MARKERS,
    clean_catalog_text,
    clean_label_lenient,
    match_key,
    normalize_name,
    clean_text,
    title_case,
)
from tests.support import evaluate_expression

# Input text -> (value from the warehouse parser, value from the lenient report parser).
NUMBER_CASES = {
    "$ 7,310,248.00": ("7310248", "7310248"),
    "204870,35": ("204870.35", "204870.35"),
    " 3,605,112.80 ": ("3605112.8", "3605112.8"),
    "1.234,56": ("1234.56", "1234.56"),
    "1,234": ("1234", "1.234"),
    "1.234": ("1.234", "1.234"),
    "1.234.567": ("1234567", "0"),
    "1,234,567": ("1234567", "0"),
    "18 200,5 pesos": ("18200.5", "0"),
    "-45.10": ("-45.1", "-45.1"),
    "-$ .5": ("-0.5", "-0.5"),
    "7.": ("7", "7"),
    "7,": ("7", "7"),
    "+7": ("7", "7"),
    "(500)": ("500", "0"),
    "1e5": ("15", "100000"),
    "1.23E+05": ("1.2305", "123000"),
    "1e-999999999": (None, "0"),
    "0.0000005": ("0.000001", "0.000001"),
    "-0.0000005": ("-0.000001", "-0.000001"),
    "0" * 50 + "1." + "4" * 60: ("1.444444", "1.444444"),
    "9" * 18: ("9" * 18, "9" * 18),
    "9" * 19: (None, "0"),
    "9" * 50: (None, "0"),
    "1.2,3,4": (None, "0"),
    "5-": (None, "0"),
    "-": (None, "0"),
    "٣": (None, "0"),
    "inf": (None, "0"),
    "1.#IND": (None, "0"),
    " 1.#IND": ("1", "0"),
    None: (None, "0"),
}

DATE_CASES = {
    "2025-03-10": "2025-03-10",
    "10/03/2025": "2025-03-10",
    "03-10-2025": "2025-03-10",
    "1/3/2025": "2025-03-01",
    "25-12-2024": "2024-12-25",
    "12/25/2024": "2024-12-25",
    "2024/2/29": "2024-02-29",
    "20250310": "2025-03-10",
    "\t2025-3-10 \n 4:3:0\u00a0": "2025-03-10",
    "2025-03-10T23:59:59": "2025-03-10",
    "1678-01-01": "1678-01-01",
    "2261-12-31": "2261-12-31",
    **dict.fromkeys(
        [
            "31/02/2025",
            "2025-02-29",
            "2025-13-01",
            "2025-00-10",
            "1677-12-31",
            "2262-01-01",
            "2025310",
        ]
    ),
    **dict.fromkeys(
        [
            "2025-03-10 24:00:00",
            "2025-03-10 10:30",
            "10/03/25",
            "2025-03",
            "2025",
            "May 8, 2024",
            None,
        ]
    ),
}

FREE_FORM_DATE_CASES = {
    "30 de abril de 2024": "2024-04-30",
    "Miércoles, 1º de ENERO del 2025": "2025-01-01",
    "May 8, 2024": "2024-05-08",
    "Sat Sept. 21st 2024": "2024-09-21",
    "8-ene-2025": "2025-01-08",
    "08MAR2025": "2025-03-08",
    "2025 dic 3": "2025-12-03",
    "10.03.2025 2:30 pm": "2025-03-10",
    "2025.3.10": "2025-03-10",
    "10/03/2025 14:30": "2025-03-10",
    "2025-03-10T14:30:00.250-05:00": "2025-03-10",
    **dict.fromkeys(
        [
            "31 de febrero de 2024",
            "abril de 2024",
            "8 ene 25",
            "por confirmar",
            "30/02/2024",
            None,
        ]
    ),
}

# Input flag -> (warehouse value, executive report value, KPI value).
FLAG_CASES = {
    "TRUE": (1, 1, 1),
    " si ": (1, 1, 0),
    "1\n": (1, 1, 0),
    "Sí": (1, 0, 0),
    "fraude": (1, 0, 0),
    "yes": (0, 1, 1),
    "1.0": (1, 0, 0),
    "0.9": (0, 0, 0),
    "2": (2, 0, 0),
    "-1.9": (-1, 0, 0),
    "2147483648": (0, 0, 0),
    "1.#QNAN": (0, 0, 0),
    None: (0, 0, 0),
}

# Input text -> (match key, normalized name, report label).
NAME_CASES = {
    " BOGOTÁ ": ("bogota", "Bogotá", "Bogotá"),
    "ana \u00a0peña": ("ana pena", "Ana Peña", "Ana \u00a0Peña"),
    "aNa ruiz": ("ana ruiz", "aNa ruiz", "Ana Ruiz"),
    "d'alba-rey 24h": ("d'alba-rey 24h", "D'Alba-Rey 24H", "D'Alba-Rey 24H"),
    "mari\u0301a": ("maria", "Mari\u0301A", "Mari\u0301A"),
    "Søren Straße 🛒": ("søren straße 🛒", "Søren Straße 🛒", "Søren Straße 🛒"),
    " n/a ": (None, None, "N/A"),
    " ": (None, None, ""),
    "<NA>": (None, None, "Desconocido"),
    None: (None, None, "Desconocido"),
}


def _parse_expected_dates(cases):
    return {
        text: iso_date and date.fromisoformat(iso_date)
        for text, iso_date in cases.items()
    }


def test_parses_numbers(spark):
    expression = f"struct({parse_number('text')}, {parse_number_lenient('text')})"
    expected = {
        text: tuple(value and Decimal(value) for value in values)
        for text, values in NUMBER_CASES.items()
    }
    assert evaluate_expression(spark, expression, NUMBER_CASES) == expected


def test_parses_dates(spark):
    assert evaluate_expression(
        spark, parse_date("text"), DATE_CASES
    ) == _parse_expected_dates(DATE_CASES)


@pytest.mark.parametrize(
    "layout",
    ["%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", "%Y/%m/%d", "%Y%m%d", "%Y-%m-%d %H:%M:%S"],
)
def test_all_leap_year_dates_round_trip(spark, layout):
    days = {
        day.strftime(layout): day
        for day in (date(2024, 1, 1) + timedelta(offset) for offset in range(366))
    }
    assert evaluate_expression(spark, parse_date("text"), days) == days


def test_date_formats_are_configurable(spark):
    month_first_cases = {
        "03/10/2025": "2025-03-10",
        "10.3.2025": "2025-03-10",
        "2025-03-10": None,
    }
    assert evaluate_expression(
        spark, parse_date("text", ["M/D/Y", "D.M.Y"]), month_first_cases
    ) == _parse_expected_dates(month_first_cases)
    with pytest.raises(ValueError, match="Y-M"):
        parse_date("text", ["Y-M"])


def test_parses_free_form_dates(spark):
    assert evaluate_expression(
        spark, parse_free_form_date("text"), FREE_FORM_DATE_CASES
    ) == _parse_expected_dates(FREE_FORM_DATE_CASES)


def test_two_digit_years_use_configured_cutoff(spark):
    expected = FREE_FORM_DATE_CASES | {
        "8 ene 25": "2025-01-08",
        "10/03/49 14:30": "2049-03-10",
        "03-10-50": "1950-03-10",
    }
    expected |= {
        "May 8th, 05": "2005-05-08",
        "29.02.00": "2000-02-29",
        "29/02/25": None,
        "3/25": None,
        "1/2/345": None,
    }
    assert evaluate_expression(
        spark, parse_free_form_date("text", last_short_year=2049), expected
    ) == _parse_expected_dates(expected)


def test_parses_flags(spark):
    expression = f"struct({parse_flag('text')}, {parse_flag_lenient('text')}, {parse_flag_lenient('text', trim=False)})"
    assert evaluate_expression(spark, expression, FLAG_CASES) == FLAG_CASES


def test_normalizes_names(spark):
    expression = f"struct({match_key('text')}, {normalize_name('text')}, {clean_label_lenient('text')})"
    assert evaluate_expression(spark, expression, NAME_CASES) == NAME_CASES


def test_reader_null_markers_match_exactly_and_null_words_ignore_case_and_padding(
    spark,
):
    expected = dict.fromkeys([*READER_NULL_MARKERS, "\tnOnE ", "\u3000"]) | {
        " #N/A": "#N/A",
        "<na>": "<na>",
        "n  a": "n a",
    }
    assert evaluate_expression(spark, clean_text("text"), expected) == expected


def test_catalog_text_preserves_inner_whitespace_and_na_literal(spark):
    expected = {
        " San  Gil\u00a0": "San  Gil",
        "n/a": "n/a",
        " NULL ": None,
        "nan": None,
        "": None,
    }
    assert evaluate_expression(spark, clean_catalog_text("text"), expected) == expected


def test_extracts_and_masks_card_digits(spark):
    expected = {
        "0012-3456 78": ("0012345678", "****-****-****-5678"),
        "…560": ("560", None),
        "ilegible": (None, None),
        "-1.#IND": (None, None),
    }
    assert (
        evaluate_expression(
            spark,
            f"struct({card_digits('text')}, {mask_card(card_digits('text'))})",
            expected,
        )
        == expected
    )


def test_folding_applies_full_canonical_decomposition(spark):
    texts = [
        "Việt Nam",
        "ΟΔΌΣ",
        "Ёлка",
        "서울",
        "İstanbul",
        "Ångström Å",
        "ﬁn ½",
        "কো",
        "が",
    ]
    decomposable = [
        chr(code_point)
        for code_point in range(0x11000)
        if unicodedata.normalize("NFD", chr(code_point)) != chr(code_point)
    ]
    texts += [" ".join(batch) for batch in itertools.batched(decomposable, 200)]
    decomposed = {text: unicodedata.normalize("NFD", text) for text in texts}
    combining_marks = {
        ord(char): None
        for text in decomposed.values()
        for char in text
        if unicodedata.category(char) == "Mn"
    }
    assert evaluate_expression(spark, fold_case_and_accents("text"), texts) == {
        text: decomposed[text].translate(combining_marks).lower() for text in texts
    }


def test_latin1_folding_matches_python(spark):
    texts = [f"{chr(code_point)}É" for code_point in range(256)]
    unaccented = (
        "".join(char for char in unicodedata.normalize("NFD", text) if char < "\u0300")
        for text in texts
    )
    assert evaluate_expression(spark, fold_case_and_accents("text"), texts) == dict(
        zip(texts, map(str.lower, unaccented))
    )


def test_folding_expression_size_is_bounded():
    """Java's regex engine makes one nested call per character class member, so a long class overflows the stack."""
    expression = fold_case_and_accents("text")
    assert len(expression.encode()) < 16_000
    assert max(map(len, re.findall(r"RLIKE r?'([^']*)'", expression))) < 100


def test_title_case_matches_python(spark):
    rng = random.Random(3)
    texts = {
        "".join(rng.choices("aZéÑяЖ \t-'1$\\\u0301店🛒", k=rng.randint(0, 12)))
        for _ in range(1000)
    }
    assert evaluate_expression(spark, title_case("text"), texts) == {
        text: text.title() for text in texts
    }


def test_long_strings_are_not_truncated(spark):
    text = "ÁB " * 20_000 + " " * 50_000 + "FIN"
    expression = f"struct({match_key('text')}, {normalize_name('text')}, {clean_label_lenient('text')}, {parse_number('text')})"
    expected = ("ab " * 20_000 + "fin", "Áb " * 20_000 + "Fin", text.title(), None)
    assert evaluate_expression(spark, expression, [text]) == {text: expected}


@pytest.mark.parametrize("size", [0, 3, 300])
def test_literal_lookups_preserve_special_characters(spark, size):
    entries = {
        f"ñ'\"\\${{java.home}}\n🛒{i}": f"${{spark.master}}{i}" for i in range(size)
    }
    expected = entries | {"other": None, None: None}
    assert evaluate_expression(spark, look_up("text", entries), expected) == expected


def test_parse_date_uses_one_regex_and_returns_null_when_no_format_matches(spark):
    expression = parse_date("text", ["D/M/Y"])
    unmatched_cases = dict.fromkeys(
        ["2024-02-03", "2024", "", " ", "--", "3/2/2024\nx", "x\n3/2/2024", None]
    )
    assert evaluate_expression(
        spark, expression, [" 3/2/2024\n", *unmatched_cases]
    ) == {" 3/2/2024\n": date(2024, 2, 3), **unmatched_cases}
    assert re.findall("RLIKE|regexp_replace", expression) == ["regexp_replace"]


def test_parse_number_matches_reference_on_all_short_inputs_with_few_regexes(spark):
    def parse_number_reference(text):
        cleaned = re.sub("[^0-9.,-]", "", text)
        separators = re.findall("[.,]", cleaned)
        has_decimals = (
            len(set(separators)) == 2
            or separators == ["."]
            or re.fullmatch("[^.,]*,[^.,]{1,2}", cleaned)
        )
        cleaned = re.sub(
            f"[^0-9{separators[-1] if has_decimals else ''}-]", "", cleaned
        ).replace(",", ".")
        return (
            Decimal(cleaned) if re.fullmatch(r"-?(\d+\.?\d*|\.\d+)", cleaned) else None
        )

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("7.,-$", repeat=length)
    ]
    expected = {text: parse_number_reference(text) for text in texts} | dict.fromkeys(
        [*READER_NULL_MARKERS, " n/A ", None]
    )
    assert evaluate_expression(spark, parse_number("text"), expected) == expected
    assert parse_number("text").count("RLIKE") <= 4
