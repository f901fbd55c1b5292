"""Unit tests for cleaning rules and text functions. The malformed values are synthetic."""

import sys
import unicodedata
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt import LENIENT, STRICT
from forecourt.functions import text
from forecourt.functions.dates import age_in_years
from forecourt.rules import price_class, service_priority
from forecourt.sources.scratch import create_small_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that asserts column expressions produce the expected result for each input."""

    def assert_results(schema, expected, *expressions):
        input_df = create_small_dataframe(
            spark, [(value,) for value in expected], schema
        )
        results = input_df.select(input_df.columns[0], *expressions).collect()
        assert {
            row[0]: row[1] if len(row) == 2 else row[1:] for row in results
        } == expected

    return assert_results


def test_parses_birth_dates(check):
    april_third = date(1995, 4, 3)
    parseable_cases = {
        "1995-04-03": (april_third, april_third),
        "1995/04/03": (april_third, april_third),
        "03/04/1995": (april_third, april_third),
        "1995-4-3": (None, april_third),
        "\xa01995-04-03\t": (None, april_third),
        "1995-04-03\n": (None, april_third),
        "12/25/1995": (None, date(1995, 12, 25)),
        "01/01/1900": (date(1900, 1, 1), date(1900, 1, 1)),
        "0001-01-01": (date(1, 1, 1), date(1, 1, 1)),
        "1582-10-10": (date(1582, 10, 10), date(1582, 10, 10)),
    }
    invalid_dates = [
        "1900-01-01",
        " 1900-01-01",
        "2001-02-29",
        "0000-01-01",
        "1995-25-12",
        "03/04/95",
        "",
        None,
    ]
    expected = parseable_cases | dict.fromkeys(invalid_dates, (None, None))
    check("dob string", expected, STRICT.birth_date(), LENIENT.birth_date())


def test_classifies_customer_types(check):
    expected = (
        dict.fromkeys(["PT Maju", "pt Maju", "Cv Maju", "UD "], ("COMPANY", "COMPANY"))
        | dict.fromkeys(["Koperasi Maju", "YAYASAN Maju"], ("INDIVIDUAL", "COMPANY"))
        | dict.fromkeys(
            ["PT. Maju", "PTMaju", " PT Maju", "PT\xa0Maju", "PT", None],
            ("INDIVIDUAL",) * 2,
        )
    )
    check("name string", expected, STRICT.customer_type(), LENIENT.customer_type())


def test_parses_prices(check):
    expected = {
        "272.400.000": (272_400_000, 272_400_000),
        "  -1.000 ": (-1000, -1000),
        "+007": (7, 7),
        str(2**63 - 1): (2**63 - 1, 2**63 - 1),
        "1,000": (None, 1000),
        "1.000,50": (None, 100_050),
        "\t5\n": (None, 5),
    } | dict.fromkeys(
        [str(2**63), "Rp 1.000", "1e3", "1 000", "٥", "...", "", None], (None, None)
    )
    check("price string", expected, STRICT.price(), LENIENT.price())


def test_standardizes_place_names(check):
    title_case_rules = replace(STRICT, unlisted_place_case=text.title_case)
    expected = {
        "dki JAKARTA": ("DKI Jakarta", "DKI Jakarta", "dki JAKARTA"),
        "DKI Jakarta ": ("Dki jakarta ", "Dki Jakarta ", "DKI Jakarta "),
        "ÉAST COAST": ("Éast coast", "Éast Coast", "ÉAST COAST"),
        "": ("", "", ""),
        None: (None, None, None),
    }
    expressions = [
        rules.place("province") for rules in (STRICT, title_case_rules, LENIENT)
    ]
    check("province string", expected, *expressions)


def test_price_class_boundaries(check):
    expected = {
        None: "UNKNOWN",
        99_999_999: "UNKNOWN",
        100_000_000: "LOW",
        249_999_999: "LOW",
        250_000_000: "MEDIUM",
        399_999_999: "MEDIUM",
        400_000_000: "HIGH",
    }
    check("price long", expected, price_class())


def test_service_priority_boundaries(check):
    expected = {0.0: "LOW", 4.9: "LOW", 5.0: "MED", 10.0: "MED", 10.1: "HIGH"}
    check("count_service double", expected, service_priority())


def test_normalize_place_name_trims_and_title_cases(check):
    names = [
        "\tbau-BAU ",
        "d.i. utara",
        "ma'rang\u3000",
        "3rd  town",
        "ÉLAN é",
        "a🏠b",
        "-",
        " ",
        "",
    ]
    expected = {name: name.strip().title() for name in names} | {None: None}
    check("name string", expected, text.normalize_place_name("name"))


def test_whitespace_matches_unicode_definition():
    separators = {"\x1c", "\x1d", "\x1e", "\x1f"}
    assert (
        set(text.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )


def test_folding_only_strips_diacritics_and_lowercases(check):
    def reference_fold(value):
        decomposed = unicodedata.normalize("NFD", value)
        return "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        ).lower()

    values = [
        "BRÉLKÁ",
        "BRE\u0301LKA",
        "Ạ\u030a",
        "Å",
        "İ",
        "Øß",
        "ǖ x\xa0",
        "ЙЁ",
        "が",
        "PLAIN",
        "",
    ]
    values += ["아반떼 GL", unicodedata.normalize("NFD", "아반떼"), "가힣"]
    check(
        "model string",
        {value: reference_fold(value) for value in values},
        text.folded("model"),
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(check):
    expected = {
        date(2006, 2, 28): 9,
        date(2006, 3, 1): 10,
        date(2016, 2, 28): 19,
        date(2016, 2, 29): 20,
    }
    check("day date", expected, age_in_years(F.lit(date(1996, 2, 29)), "day"))
