"""Tests that number, timestamp and name parsing matches Python's behaviour."""

import math
import re
from datetime import datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import override_conf, evaluate_column_function
from wardlight.functions import times
from wardlight.functions.base_types import detect_type, type_label
from wardlight.functions.numbers import (
    finite_or_null,
    integer_value,
    is_float,
    is_integer,
    parse_number,
)
from wardlight.functions.places import decode_borough, geoid_code, normalize_address
from wardlight.functions.text import safe_name

NUMBER_FRAGMENTS = [
    "",
    "0",
    "12",
    "_",
    ".",
    "e",
    "E",
    "+",
    "-",
    " ",
    "\v",
    "\n",
    "d",
    "x",
    "inf",
    "inity",
    "NaN",
]


def try_parse(parser, text):
    try:
        return parser(text)
    except ValueError:
        return None


def assert_parsing_matches_python(spark, values):
    def parse_numeric_fields(text):
        integer = F.when(is_integer(text), integer_value(text))
        return F.struct(
            is_integer(text),
            is_float(text),
            integer,
            finite_or_null(parse_number(text)),
        )

    for value, actual in zip(
        values,
        evaluate_column_function(spark, parse_numeric_fields, values),
        strict=True,
    ):
        integer, number = try_parse(int, value), try_parse(float, value)
        assert tuple(actual) == (
            integer is not None,
            number is not None,
            integer if integer is not None and -(2**63) <= integer < 2**63 else None,
            number if number is not None and math.isfinite(number) else None,
        ), repr(value)


def test_number_parsing_matches_python_for_all_fragment_combinations(spark):
    assert_parsing_matches_python(
        spark,
        sorted(
            {"".join(fragments) for fragments in product(NUMBER_FRAGMENTS, repeat=4)}
        ),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.one_of(st.integers(), st.floats()).map(lambda n: f"{n:_}"), min_size=30)
)
def test_formatted_numbers_round_trip(spark, values):
    assert_parsing_matches_python(spark, values)


def test_type_detection_handles_long_values_without_stack_overflow(spark):
    values = [
        "1_" * 100_000 + "1",
        "1_" * 100_000 + "1.5",
        "1_" * 100_000,
        " " * 200_000 + "x",
    ]
    actual = evaluate_column_function(
        spark, lambda text: type_label(detect_type(text)), values
    )
    assert actual == ["int", "float", "string", "string"]


def test_is_float_rejects_non_ascii_characters(spark):
    assert (
        evaluate_column_function(spark, is_float, ["١٢", "\u00a012", "ınf"])
        == [False] * 3
    )


def test_timestamp_parsing_matches_strptime(spark):
    years = ["0001", "1582", "1900", "2000", "2011", "2012", "2100", "2400", "9996"]
    numbers = [text for n in range(34) for text in {str(n), f"{n:02d}"}]
    months = [text for text in numbers if int(text) <= 13]
    values = [f"{m}/{d}/{y} 1:2:3 pm" for m, d, y in product(months, numbers, years)]
    values += [f"2/29/{year:04d} 1:2:3 pm" for year in range(1, 10_000)]
    times_of_day = product(
        months,
        ("0", "07", "59", "60"),
        ("0", "59", "60", "61"),
        ("AM", "pm", "Pm", "M"),
    )
    values += [
        f"03/14/2010 {hour}:{minute}:{second} {am_pm}"
        for hour, minute, second, am_pm in times_of_day
    ]

    def parse_timestamp_fields(text):
        extractors = (
            times.year_of,
            times.month_of,
            times.day_of,
            times.day_of_year_of,
            times.hour_of,
        )
        return F.struct(
            times.parse_time(text),
            *(extract(times.valid_timestamp_or_null(text)) for extract in extractors),
        )

    for value, actual in zip(
        values,
        evaluate_column_function(spark, parse_timestamp_fields, values),
        strict=True,
    ):
        dt = try_parse(
            lambda text: datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p"), value
        )
        expected = (
            (dt, dt.year, dt.month, dt.day, dt.timetuple().tm_yday, dt.hour)
            if dt
            else (None,) * 6
        )
        assert tuple(actual) == expected, value


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_rejects_extra_whitespace_and_two_digit_years(spark, ansi):
    valid = "01/15/2010 03:04:05 PM"
    values = [
        f" {valid}",
        f"{valid} ",
        f"{valid}\n",
        valid.replace(" ", "  "),
        re.sub("2010", "10", valid),
    ]
    with override_conf(spark, "spark.sql.ansi.enabled", ansi):
        actual = evaluate_column_function(
            spark, times.parse_time, [valid, None, *values]
        )
    assert actual == [datetime(2010, 1, 15, 15, 4, 5), *[None] * 6]


def test_type_detection_supports_custom_timestamp_format(spark):
    values = ["2010-01-15", "2010-02-30", "01/15/2010 03:04:05 PM", "7"]
    actual = evaluate_column_function(
        spark, lambda text: type_label(detect_type(text, "yyyy-MM-dd")), values
    )
    assert actual == ["datetime", "string", "string", "int"]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            normalize_address,
            {"\t12 élm  st\r\n": "12 ÉLM  ST", "": None, " \v": "", None: None},
        ),
        (normalize_address, {"\u00a0a\u00a0": "\u00a0A\u00a0"}),
        (decode_borough, {"SI": "STATEN ISLAND", "si": None, "SI ": None, None: None}),
        (geoid_code, {"86000US07002": "07002", "1US2US03": "03", "none": "none"}),
        (
            safe_name,
            {
                "ZIP/Loc Code": "ZIP_Loc_Code",
                "1 (a)": "X1__a_",
                "": "X",
                "\U0001f3e0": "X_",
            },
        ),
    ],
)
def test_normalizes_names_and_codes(spark, function, cases):
    assert evaluate_column_function(spark, function, list(cases)) == list(
        cases.values()
    )
