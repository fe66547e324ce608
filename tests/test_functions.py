"""Tests for the column functions, using explicit cases and property-based checks against the standard library."""

import unicodedata
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import create_df
from voltscout.functions import cells, display, geo, numeric, text
from voltscout.functions.sql import literal

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_df(spark, f"n int, x {data_type}", enumerate(values))
    return [value for _, value in sorted(df.selectExpr("n", expression).collect())]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def test_null_if_missing_matches_tokens_exactly(spark):
    cases = {
        "NA": None,
        "": None,
        "#N/A": None,
        None: None,
        " NA": " NA",
        "na": "na",
        " ": " ",
    }
    assert_expression_results(spark, cells.null_if_missing("x"), cases)


def test_number_parses_only_finite_decimals(spark):
    valid_cases = {
        " 22\t": 22.0,
        "+7": 7.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "-3\n": -3.0,
    }
    invalid_inputs = [
        "7,4",
        "1d",
        "1f",
        "inf",
        "NaN",
        "0x10",
        "1e999",
        "22 kW",
        "\xa022",
        "２２",
        "1_000",
        ".",
        "",
        None,
    ]
    assert_expression_results(
        spark, cells.number("x"), valid_cases | dict.fromkeys(invalid_inputs)
    )


@few_examples
@given(st.lists(st.text("0123456789.eE+- d,", max_size=7), min_size=100, max_size=100))
def test_number_matches_python_reference(spark, values):
    assert evaluate_expression(spark, cells.number("x"), values) == list(
        map(brute_force.number, values)
    )


def test_parse_year_truncates_decimals(spark):
    assert_expression_results(
        spark,
        cells.parse_year("x"),
        {"2023.9": 2023, " 2019": 2019, "total": None, "1e30": None},
    )


def test_parse_percentage_accepts_decimal_comma(spark):
    cases = {
        "10,5%": 10.5,
        "2": 2.0,
        "\xa05,3 % ": 5.3,
        "x": None,
        "1.234,5": None,
        "<0,1%": None,
    }
    assert_expression_results(spark, cells.parse_percentage("x"), cases)


def test_boolean_parsing_ignores_case_but_not_whitespace(spark):
    cases = {
        "YES": True,
        "tRuE": True,
        "1": True,
        "y": False,
        "1.0": False,
        " 1": False,
        None: False,
    }
    assert_expression_results(spark, cells.is_true("x"), cases)
    assert_expression_results(
        spark,
        cells.parse_boolean("x"),
        {"No": False, "0": False, "True": True, "y": None, None: None},
    )


def test_parse_plug_types_deduplicates_and_defaults_to_unknown(spark):
    cases = {
        "ccs2; CCS2;;Type 2": ["CCS2", "TYPE 2"],
        " ; ": ["UNKNOWN"],
        "NA": ["UNKNOWN"],
    }
    assert_expression_results(spark, cells.parse_plug_types("x"), cases)


def test_strip_whitespace_handles_unicode_whitespace(spark):
    assert_expression_results(
        spark,
        text.strip_whitespace("x"),
        {"\t\xa0 a  b\n": "a  b", " \n ": "", "a\nb": "a\nb", None: None},
    )


def test_match_key_normalizes_accents_width_and_ligatures(spark):
    decomposed = unicodedata.normalize("NFD", "Paraná")
    cases = {
        "São-Paulo 123": "saopaulo123",
        decomposed: "parana",
        "ＳＰ": "sp",
        "ﬁm": "fim",
        "Tromsø": "tromsø",
    }
    assert_expression_results(
        spark,
        text.match_key("x"),
        cases | {"Nº 1": "no1", "София": "софия", "-": "", None: None},
    )


@few_examples
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x2AF), max_size=12),
        min_size=100,
        max_size=100,
    )
)
def test_match_key_matches_unicodedata_reference(spark, values):
    expected = [
        "".join(filter(str.isalnum, unicodedata.normalize("NFKD", value).lower()))
        for value in values
    ]
    assert evaluate_expression(spark, text.match_key("x"), values) == expected


@few_examples
@given(st.lists(st.text("abzABZçÃøßﬁЖд '-3.", max_size=12), min_size=100, max_size=100))
def test_title_case_matches_python_reference(spark, values):
    assert evaluate_expression(spark, text.title_case("x"), values) == [
        value.title() for value in values
    ]


def test_long_strings_are_not_truncated(spark):
    value = " " * 200_000 + "á" * 200_000 + " " * 200_000 + "z "
    assert evaluate_expression(
        spark, text.match_key(text.strip_whitespace("x")), [value]
    ) == ["a" * 200_000 + "z"]


def test_round_half_even_and_truncate_to_bigint(spark):
    assert_expression_results(
        spark,
        numeric.round_half_even("x"),
        {2.5: 2, 3.5: 4, -0.5: 0, 1e300: None},
        "double",
    )
    assert_expression_results(
        spark, numeric.truncate_to_bigint("x"), {2.9: 2, -2.9: -2}, "double"
    )


def test_format_brazilian_number_rounds_half_away_from_zero(spark):
    cases = {
        1234.25: "1.234,3",
        0.35: "0,4",
        0.0: "0,0",
        -0.04: "0,0",
        -1234567.05: "-1.234.567,1",
    }
    assert_expression_results(
        spark, display.format_brazilian_number("x", 1), cases, "double"
    )


def test_format_brazilian_timestamp_is_utc_and_day_first():
    brasilia_time = datetime(2026, 8, 3, 11, 5, 9, tzinfo=timezone(timedelta(hours=-3)))
    assert display.format_brazilian_timestamp(brasilia_time) == "'03/08/2026, 14:05:09'"


def test_wkt_point_puts_longitude_first_and_avoids_negative_zero(spark):
    cases = {
        -29.0: "POINT (-52.000000 -29.000000)",
        -1e-9: "POINT (-52.000000 0.000000)",
    }
    assert_expression_results(spark, geo.wkt_point("x", "-52D"), cases, "double")


def test_distance_is_correct_across_antimeridian(spark):
    distance_expr = geo.chord_to_arc_km(
        geo.chord_distance(
            geo.to_cartesian("0D", "179.5D"), geo.to_cartesian("0D", "x")
        )
    )
    assert evaluate_expression(
        spark, distance_expr, [-179.5, -0.5], "double"
    ) == pytest.approx([111.19493, 20015.0868])


def test_sql_literals_round_trip(spark):
    values = [
        "d'Oeste",
        "a\\b",
        "${spark.app.name}",
        "%_",
        0.1,
        -1e-300,
        float("inf"),
        7,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
