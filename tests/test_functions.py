from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, col

from formbook.functions import dates, file_names, racing, text
from formbook.sources.storage import create_local_df
from tests.support.made_up import NO_BREAK_SPACE


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, schema="x string"):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = create_local_df(spark, rows, schema).select(expression).collect()
        assert {case: row[0] for case, row in zip(cases, results, strict=True)} == cases

    return assert_cases


def test_clean_text(check):
    long_text = "a" + " " * 200_000 + "b"
    cases = {
        f"\t a\nb {NO_BREAK_SPACE}\r\n": "a\nb",
        " \N{EM SPACE}": None,
        "": None,
        None: None,
    }
    cases |= {long_text + " " * 200_000: long_text, "\N{HORSE} ": "\N{HORSE}"}
    check(text.clean_text(col("x")), cases)


def test_parse_number(check):
    valid_cases = {
        "+850.00": 850.0,
        "1.2e+02": 120.0,
        f"{NO_BREAK_SPACE}.5\n": 0.5,
        "-3.": -3.0,
    }
    invalid_inputs = [
        "6f",
        "1d",
        "1,200",
        "nan",
        "inf",
        "1e999",
        "0x10",
        "1 2",
        ".",
        "",
        None,
    ]
    check(text.parse_number(col("x")), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_integer(check):
    invalid_inputs = [
        "3A",
        "3.0",
        "99999999999",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "",
        None,
    ]
    check(
        text.parse_integer(col("x")),
        {" 007\t": 7, "+3": 3} | dict.fromkeys(invalid_inputs),
    )


def test_parse_compact_date(check):
    invalid_inputs = ["20230229", "20231340", "00000101", "2023011", None]
    cases = {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    check(dates.parse_compact_date(col("x")), cases)


def test_utc_week_start_ignores_session_time_zone(check, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    cases = {
        datetime(2023, 1, 1, 23, 59, tzinfo=UTC): date(2022, 12, 26),
        datetime(2023, 1, 2, tzinfo=UTC): date(2023, 1, 2),
    }
    check(dates.week_start(dates.utc_date("x")), cases, "x timestamp")


def test_parse_file_names(check):
    chart_cases = {
        "a/b/f120230105tch.xml": "F1",
        "20230105tch.xml": None,
        "B20230105TCH.XML": None,
    }
    check(file_names.parse_chart_file_name(col("x"))["track_code"], chart_cases)
    card_cases = {"c/SIMD20230105A_pr.xml.zip": "PR", "SIMD20230105A_USAX.zip": None}
    check(file_names.parse_card_file_name(col("x"))["country"], card_cases)


def test_distances(check):
    cases = {
        (650.0, "F"): 6.5,
        (440.0, "Y"): 2.0,
        (1600.0, "M"): None,
        (650.0, "f"): None,
    }
    check(
        racing.distance_furlongs(col("x"), col("unit")), cases, "x double, unit string"
    )
    check(
        racing.sprint_route(col("x")),
        {7.0: "Sprint", 7.5: "Route", None: "Route"},
        "x double",
    )


def test_race_class(check):
    cases = {
        "Starter Handicap": "Stakes",
        "Maiden Claiming": "Maiden Claiming",
        "Maiden  Claiming": "Maiden Special Weight",
        "Maiden Optional Claiming": "Maiden Special Weight",
        "Starter Optional Claiming": "Starter Allowance",
        "Allowance Optional Claiming": "Optional Claiming",
        "Local Trial": "Optional Claiming",
        "Allowance": "Allowance",
        "x" * 10_000 + "clm": "Claiming",
        "Match": "Other",
        None: "Other",
    }
    check(racing.race_class(col("x")), cases)


def test_odds(check):
    valid_cases = {"20/1": 21.0, "9/5": 2.8, " 9 / 2 ": 5.5, "3": 3.0, "0": 0.0}
    invalid_inputs = [
        "5/0",
        "5/2/1",
        "5/",
        "/2",
        "5-2",
        "EVEN",
        "inf/1",
        "1e308/1e-9",
        " ",
        None,
    ]
    check(racing.decimal_odds(col("x")), valid_cases | dict.fromkeys(invalid_inputs))
    check(
        racing.implied_probability(col("x")),
        {4.0: 0.25, 0.0: None, None: None},
        "x double",
    )


def test_labels(check):
    cases = {1.0: [1, 1], 3.0: [0, 1], 4.0: [0, 0], 0.0: [0, 1], None: [0, 0]}
    check(array(racing.won(), racing.in_the_money()), cases, "post_official_fin double")


def test_field_bucket(check):
    cases = {0: None, 6: "<=6", 7: "7-8", 10: "9-10", 11: "11+", 20: "11+", 21: None}
    check(racing.field_bucket(col("x"))["field_bucket"], cases, "x int")
