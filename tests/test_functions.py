import math
import sys
import unicodedata
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import example, given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import col, parse_json, struct

from tests import row_by_row as model
from yearbook.functions import numbers, text
from yearbook.functions.json_values import scalar_text
from yearbook.functions.times import timestamp

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            numbers.leading_integer,
            {"2020/2021": 2020, "Year 2021": None, "2021.0": 2021, " +7": 7, "-": None},
        ),
        (
            numbers.stripped_integer,
            {
                "2020/2021": 20202021,
                "2020-2021": 2020,
                "FY-2021": -2021,
                "2021.0": 20210,
            },
        ),
        (
            numbers.leading_number,
            {"1,234.5": 1234.5, "12,5": 125, "1 000": 1, "1e3": 1000, "(500)": None},
        ),
        (
            numbers.stripped_number,
            {
                "1.234.567": 1.234,
                "1 000": 1000,
                "Cr. 1,500": 0.15,
                "1e3": 13,
                "NaN": None,
            },
        ),
        (
            text.clean_text,
            {
                "\N{NO-BREAK SPACE} a  b\t": "a  b",
                "\N{IDEOGRAPHIC SPACE}": None,
                "null": "null",
            },
        ),
        (
            text.is_email_address,
            {
                "a@b.c": True,
                "a@b": False,
                "a b@c.d": False,
                "a@@b.c": False,
                "a@b.c\n": False,
            },
        ),
        (
            lambda label: text.truncate_label(label, 5),
            {"abcde": "abcde", "abcdef": "ab...", "🌾" * 6: "🌾🌾..."},
        ),
    ],
)
def test_string_functions_on_known_inputs(spark, function, cases):
    assert evaluate(spark, function, "string", cases) == list(cases.values())


@property_test_settings
@given(
    strategies.lists(
        strategies.text("0123456789.,-+eE x\t", max_size=9), min_size=200, max_size=200
    )
)
def test_number_parsers_match_reference_model(spark, cells):
    parsers = {
        numbers.leading_integer: model.api_year,
        numbers.stripped_integer: model.file_year,
        numbers.leading_number: model.api_value,
        numbers.stripped_number: model.file_value,
    }
    results = evaluate(
        spark, lambda cell: struct(*(parse(cell) for parse in parsers)), "string", cells
    )
    assert results == [
        tuple(parse(cell) for parse in parsers.values()) for cell in cells
    ]


@property_test_settings
@given(
    strategies.lists(
        strategies.floats(allow_nan=False, allow_infinity=False),
        min_size=200,
        max_size=200,
    )
)
@example(
    [
        25.0,
        -0.0,
        0.15,
        1e7,
        1e-7,
        12345678.5,
        1e15,
        2e23,
        1e23,
        2.82879384806159e17,
        0.1 + 0.2,
        5e-324,
    ]
)
def test_plain_decimal_is_shortest_round_trip_representation(spark, values):
    assert evaluate(spark, numbers.plain_decimal, "double", values) == list(
        map(model.plain, values)
    )


@pytest.mark.parametrize(
    ("decimals", "cases"),
    [
        (
            2,
            {
                "1234567.891": "1.234.567,89",
                "1500": "1.500",
                "0.125": "0,13",
                "-0.004": "-0",
                "999.995": "1.000",
            },
        ),
        (0, {"2.5": "3", "-1234.4": "-1.234", None: "-"}),
    ],
)
def test_local_number_format(spark, decimals, cases):
    values = [value and Decimal(value) for value in cases]
    labels = evaluate(
        spark,
        lambda value: numbers.format_local_number(value, decimals),
        "decimal(18,4)",
        values,
    )
    assert labels == list(cases.values())


def test_percent_change(spark):
    cases = {
        (50, 75): 50,
        (0, 0): 0,
        (0, -5): 100,
        (-10, -5): -50,
        (-3, -3): 0,
        (0, None): None,
        (None, 1): None,
    }
    changes = evaluate(
        spark,
        lambda pair: numbers.percent_change(pair[0], pair[1]),
        "array<int>",
        cases,
    )
    assert changes == list(cases.values())
    assert math.copysign(1, changes[4]) == 1


def test_fold_matches_unicode_reference_for_cased_and_accented_characters(spark):
    unicode_3_2 = unicodedata.ucd_3_2_0
    characters = (
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicode_3_2.category(chr(code))[0] != "C"
    )
    samples = [
        f"A{char}z"
        for char in characters
        if unicodedata.decomposition(char) or unicodedata.combining(char)
    ]
    samples += [f"É{chr(code)}🌾" for code in range(0xAC00, 0xD7A4)]
    samples += [
        "ΟΔΟΣ",
        "Straße",
        "m²",
        "병상 수",
        unicodedata.normalize("NFD", "병상 수"),
        "",
        None,
    ]
    assert evaluate(spark, text.fold, "string", samples) == list(
        map(model.fold, samples)
    )


def test_json_numbers_are_formatted_as_shortest_plain_decimal(spark):
    cases = {
        "1e23": "1" + "0" * 23,
        "8.41e21": "841" + "0" * 19,
        "-1.50e-7": "-0.00000015",
        "-0.0": "0",
        "1e999": None,
    }
    assert evaluate(
        spark, lambda number: scalar_text(parse_json(number)), "string", cases
    ) == list(cases.values())


def test_digest_avoids_delimiter_and_null_collisions(spark):
    pairs = [
        ("a|b", "c"),
        ("a", "b|c"),
        ("null", "a"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        (None, None),
    ]
    keys = evaluate(
        spark,
        lambda pair: F.hex(text.digest(pair[0], pair[1])),
        "array<string>",
        pairs * 2,
    )
    assert len(set(keys)) == len(pairs) and keys[: len(pairs)] == keys[len(pairs) :]


def test_timestamps_are_independent_of_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    datetimes = (
        datetime(2026, 2, 1),
        datetime(2026, 2, 1, 7, tzinfo=timezone(timedelta(hours=7))),
    )
    assert (
        spark.range(1).select(*map(timestamp, datetimes)).first()
        == (datetime(2026, 2, 1),) * 2
    )
