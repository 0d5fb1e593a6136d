"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from pricetrail.functions import dates, location, numbers, text, urls
from pricetrail.operators.offer_cleaning import locate
from tests.support import create_dataframe, to_sorted_tuples


@pytest.fixture
def check(spark):
    def assert_outputs(function, cases, input_type="string"):
        input_df = create_dataframe(
            spark, {"n": "int", "x": input_type}, enumerate(x for x, _ in cases)
        )
        results = to_sorted_tuples(input_df.select("n", function(F.col("x"))))
        assert [(x, result) for (x, _), (_, result) in zip(cases, results)] == cases

    return assert_outputs


def check_both_compat_modes(check, function, cases, input_type="string"):
    check(function, [(x, current) for x, current, _ in cases], input_type)
    check(
        partial(function, compat=True),
        [(x, legacy) for x, _, legacy in cases],
        input_type,
    )


def test_parse_price(check):
    cases = [
        (["450 000 zł"], 450000, 450000),
        (["450000 ZŁ"], 450000, 450000),
        (["1 250 000 zł"], 1250000, 250000),
        (["399 999,99 zł"], Decimal("399999.99"), 99),
        (["460 000 zł", "450\xa0000 zł"], 450000, 0),
        (["460 000 zł", "9 500 zł/m²", None], 460000, 9500),
        (["5 zł"], 5, 0),
        (["9" * 17 + " zł"], None, None),
        (["Zapytaj o cenę"], 0, 0),
        ([], 0, 0),
        (None, 0, 0),
    ]
    check_both_compat_modes(check, numbers.parse_price, cases, "array<string>")


def test_parse_surface(check):
    cases = [
        ("48,5 m²", 48.5, 48.5),
        ("48.5 m²", 48.5, 48),
        ("9 m²", 9, None),
        (None, None, None),
    ]
    check_both_compat_modes(check, numbers.parse_surface, cases)


def test_parse_rent(check):
    cases = [("1 200 zł", 1200, 1), ("450,50 zł", 450.5, 450), ("brak", None, None)]
    check_both_compat_modes(check, numbers.parse_rent, cases)


def test_parse_floor(check):
    non_numeric_cases = [
        ("parter", 0),
        ("suterena", -1),
        ("Parter", None),
        ("poddasze", None),
        (None, None),
    ]
    check(numbers.parse_floor, [("3", 3), ("> 10", 10), ("-1", 1), *non_numeric_cases])


def test_parse_grouped_number(check):
    invalid_cases = [
        (cell, None) for cell in ("", "-", "1,5", "1\xa0000", "1e3", "9" * 15, None)
    ]
    parse = partial(numbers.parse_grouped_number, data_type="decimal(18,4)")
    check(parse, [(" 1 200 300 ", 1200300), ("62.50", 62.5), *invalid_cases])


def test_round_average_rounds_scaled_double_half_to_even(check):
    check(
        numbers.round_average,
        [(0.5015, 0.501), (10.0625, 10.062), (None, None)],
        "double",
    )


def test_date_parsers_require_valid_date_and_full_match(check):
    invalid_dates = [
        "31.02.2021",
        "1.3.21",
        "1.3.2021\n",
        " 1.3.2021",
        "1.1.0000",
        None,
    ]
    check(
        dates.parse_quote_date,
        [("1.03.2021", date(2021, 3, 1)), *((x, None) for x in invalid_dates)],
    )
    invalid_dates = ["2021-02-29", "21-1-1", "2021-03", "2021-03-01 10:00", "", None]
    check(
        dates.parse_iso_date,
        [("2020-2-29", date(2020, 2, 29)), *((x, None) for x in invalid_dates)],
    )


def test_timestamp_ntz_literal_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2021, 3, 28, 2, 30, 0, 1)
    assert to_sorted_tuples(
        spark.range(1).select(dates.timestamp_ntz_literal(dst_gap_time))
    ) == [(dst_gap_time,)]


def test_text_functions(check):
    check(text.strip_text, [("\xa0\n a b\u2009", "a b"), (" ", ""), (None, None)])
    check(text.link_key, [(" HTTP://Ż#A  ", " http://ż#a"), ("a\t", "a\t")])
    check(
        partial(text.from_marker, marker="|"),
        [("ż|b|c", "|b|c"), ("abc", "abc"), ("", "")],
    )


def test_clean_street(check):
    cases = [
        ("ul Prosta", "Prosta", "Prosta"),
        (" ul. Kulmowa", "Kulmowa", "Kmowa"),
        ("Ul. Długa", "Długa", "Ul. Długa"),
        ("Ulubiona", "Ulubiona", "Ulubiona"),
        ("", "", ""),
    ]
    check_both_compat_modes(check, location.clean_street, cases)


def test_url_parameter_extraction(check):
    cases = [
        ("x?a=1&a=2.5&a=bad", 2.5),
        ("x?%61=%37", 7),
        ("a=1", None),
        ("x?a=1.234&%", None),
    ]
    check(
        lambda url: urls.extract_last_amount(urls.parse_query_parameters(url), "a"),
        cases,
    )
    cases = [("x?n=10&n=9&n=09&n=&n=x", ["9", "10"]), ("x", [])]
    check(
        lambda url: urls.extract_distinct_integers(
            urls.parse_query_parameters(url), "n"
        ),
        cases,
    )


def test_location_fallback_order(spark):
    cases = [
        (
            ["Stegny", "ul. Puławska"],
            "Ładne M3",
            [],
            ("Stegny", "ul. Puławska", "crumbs"),
        ),
        (["Stegny", "Puławska"], "Ładne M3", [], ("Stegny", "Puławska", "crumbs")),
        (["Stegny"], "Ładne M3", None, ("Stegny", "", "none")),
        (["Puławska"], "Ładne M3", [], ("", "Puławska", "crumbs")),
        (
            ["Stegny"],
            "M3, ul. Jana Kazimierza",
            [],
            ("", "ul. Jana Kazimierza", "title"),
        ),
        ([], "M3, ul. Żółwia 12", [], ("", "ul. Żółwia 12", "title")),
        ([], "M3, ul. Prosta blisko metra", [], ("", "ul. Prosta", "title")),
        ([], "ul. Prosta", [], ("", "", "none")),
        (
            ["Stegny"],
            "M3",
            ["Przy ul. Jana Pawła."],
            ("Stegny", "ul. Jana Pawła", "description"),
        ),
        (
            [],
            "M3",
            ["Przy ul. Prostej w centrum.", "Adres: ul. Prosta."],
            ("", "", "none"),
        ),
        (
            [],
            "M3",
            ["Cicho.", None, "Adres: ul. Prosta."],
            ("", "ul. Prosta", "description"),
        ),
        (
            [],
            "M3",
            ["Przy ulicy Jana Olbrachta, cicho."],
            ("", "Jana Olbrachta", "description"),
        ),
        (
            [],
            "M3",
            ["-" * 100_000 + " ulicy Prostej w centrum."],
            ("", "Prostej", "description"),
        ),
    ]
    extracts_df = create_dataframe(
        spark,
        {"n": "int", "crumbs": "array<string>", "paragraphs": "array<string>"},
        [
            (
                n,
                [
                    "Start",
                    "Lokale",
                    "region",
                    "Miasto",
                    "Wola",
                    *extra_breadcrumbs,
                    title,
                ],
                paragraphs,
            )
            for n, (extra_breadcrumbs, title, paragraphs, _) in enumerate(cases)
        ],
    )
    locations_df = locate(
        extracts_df, create_dataframe(spark, {"borough": "string"}, [("Stegny",)])
    )
    actual = to_sorted_tuples(locations_df, "n", "borough", "street", "street_source")
    assert [row[1:] for row in actual] == [expected for *_, expected in cases]
