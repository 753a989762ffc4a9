import csv
import io
import itertools
import re

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placewise.functions import csv_text
from placewise.functions.json_text import parse_json_strict
from placewise.functions.numbers import (
    format_decimal,
    finite_or_null,
    is_number,
    read_double,
    read_int,
    round_two_decimals,
)
from placewise.functions.text import (
    clean_header,
    clean_name,
    clean_name_of,
    empty_as_null,
)
from placewise.session import create_small_dataframe
from tests.feeds import BYTE_ORDER_MARK, INFINITY, NAN


def evaluate(spark, expression, values, data_type="string"):
    df = create_small_dataframe(spark, zip(values), f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_double_parses_only_finite_decimals(spark, settings, ansi):
    valid = {
        " 45.2\t": 45.2,
        "4.5E1": 45.0,
        "+3": 3.0,
        "-.5": -0.5,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        "1,200",
        "12%",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        ".",
        "1 2",
        None,
    ]
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, read_double("x"), valid | dict.fromkeys(invalid))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_int_truncates_and_returns_null_on_int32_overflow(spark, settings, ansi):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "2e3": 2000,
        "2147483647.9": 2**31 - 1,
        "abc": None,
    }
    expected |= {
        "-2147483648.9": -(2**31),
        "2147483648": None,
        "-2147483649": None,
        "1e999": None,
    }
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, read_int("x"), expected)


def test_number_parsing_matches_decimal_regex_for_short_strings(spark):
    pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *")
    texts = [
        "".join(chars) for chars in itertools.product(["", *"01.-e xpd\x01"], repeat=5)
    ]
    expected = {
        text: float(text) if pattern.fullmatch(text) else None for text in texts
    }
    assert_maps(spark, read_double("x"), expected)
    assert_maps(
        spark, is_number("x"), {text: expected[text] is not None for text in expected}
    )


def test_nan_and_infinities_become_null(spark):
    values = [1.5, NAN, INFINITY, -INFINITY, None]
    assert evaluate(spark, finite_or_null("x"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_round_two_decimals_rounds_half_away_from_zero(spark):
    expected = {
        2.675: 2.68,
        -2.675: -2.68,
        2.67499999: 2.68,
        2.674: 2.67,
        1e300: 1e300,
        None: None,
    }
    assert_maps(spark, round_two_decimals("x"), expected, "double")


def test_format_decimal_defaults_to_four_places_with_leading_digit(spark):
    expected = {
        -0.123: "-0.1230",
        1.0: "1.0000",
        0.00004: "0.0000",
        0.00005: "0.0001",
        None: None,
    }
    assert_maps(spark, format_decimal("x"), expected, "double")
    assert_maps(spark, format_decimal("x", 2), {0.125: "0.13", -1.0: "-1.00"}, "double")


def test_only_empty_strings_become_null(spark):
    assert_maps(spark, empty_as_null("x"), {"": None, " ": " ", "a": "a", None: None})


def test_supports_column_names_with_dots_quotes_and_backticks(spark):
    name = "St. O'Brien `x`"
    df = spark.range(1).select(F.lit("7.5").alias(name))
    assert tuple(df.select(read_double(name), read_int(name)).first()) == (7.5, 7)


def test_name_normalization_is_consistent_for_headers_and_values(spark):
    expected = {
        " Median Income ": "median_income",
        "No.": "no",
        "\tÎLE  A\r": "île__a",
        ". a": "_a",
    }
    assert {raw: clean_name(raw) for raw in expected} == expected
    assert_maps(spark, clean_name_of(F.col("x")), expected)


def test_clean_header_rejects_column_name_collisions():
    with pytest.raises(ValueError, match="collide.*'No.', 'no'"):
        clean_header(["Year", "No.", "no"])


def test_parse_json_strict_requires_single_complete_value(spark):
    invalid = [
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1",
        "['1']",
        "[NaN]",
        "{}",
        "null",
        "",
        None,
    ]
    expected = {"[1]": ["1"], " []\n": []} | dict.fromkeys(invalid)
    assert_maps(spark, parse_json_strict("x", "array<string>"), expected)


def test_lines_with_stray_quotes_are_malformed(spark):
    expected = dict.fromkeys(["", ",", 'a,"b,c"', '""', '""""', '"a""b",'], True)
    expected |= dict.fromkeys(
        ['"', 'a"b', '"a"b', ' "a"', '"a" ', '"a,b', '"""'], False
    )
    assert_maps(spark, csv_text.is_well_formed(F.col("x")), expected)


def test_lines_end_at_lf_or_crlf_only(spark):
    content = f"{BYTE_ORDER_MARK}\r\na\rb\r\n\nc\r"
    assert evaluate(spark, csv_text.split_lines("x"), [content]) == [
        ["", "a\rb", "", "c\r"]
    ]
    assert evaluate(spark, csv_text.first_line("x"), [content]) == ["a\rb"]


@hypothesis.settings(max_examples=25, deadline=None, database=None)
@hypothesis.given(
    st.lists(st.lists(st.text('a ,"\\é'), min_size=1, max_size=5), min_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_stdlib_csv_writer(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    line = F.col("x")
    fields = F.transform(csv_text.split_fields(line), csv_text.unescape)
    parsed = F.when(csv_text.is_well_formed(line), fields)
    assert evaluate(spark, parsed, buffer.getvalue().splitlines()) == records
