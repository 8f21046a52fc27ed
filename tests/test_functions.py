"""Edge-case tests for column expressions. Malformed inputs are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from pitwall.functions import json_text, parsing
from pitwall.functions.csv_text import csv_fields
from pitwall.functions.names import name_key
from pitwall.functions.numbers import magnitude_bucket
from pitwall.session import session_settings
from tests.support import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    def check(column_fn, cases: dict, sql_type: str = "string") -> None:
        cases = {None: None, **cases}
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            input_df = create_df(
                spark, f"given {sql_type}", *((case,) for case in cases)
            )
            assert (
                dict(input_df.select("given", column_fn(col("given"))).collect())
                == cases
            )

    return check


def rejected(*texts: str) -> dict:
    return dict.fromkeys(texts)


def test_parse_integer_rejects_malformed_and_out_of_range_values(check):
    check(
        lambda text: parsing.parse_integer(text, "int"),
        {"007": 7, "-0": 0, "-2147483648": -(2**31)}
        | rejected("2147483648", "+1", " 1", "1\n", "1.0", "", "-", "１"),
    )


def test_parse_float_rejects_malformed_and_non_finite_values(check):
    check(
        lambda text: parsing.parse_float(text, "float"),
        {"7.5": 7.5, "-2": -2.0, "25E-2": 0.25}
        | rejected("1e39", "NaN", "Infinity", ".5", "5f"),
    )


def test_parses_iso_and_day_first_dates(check):
    check(
        parsing.parse_iso_or_day_first_date,
        {"03/08/2024": date(2024, 8, 3), "2024-02-29": date(2024, 2, 29)}
        | rejected(
            "2023-02-29", "08/23/2024", "3/8/2024", "2024", "2024-08-03 ", "0000-01-01"
        ),
    )


def test_parse_lap_time_returns_milliseconds(check):
    check(
        parsing.parse_lap_time,
        {"1:02.003": 62_003, "99:59.999": 5_999_999, "0:00.000": 0}
        | rejected("1:60.000", "100:00.000", "62.003", "1:02.00", "no time"),
    )


def test_start_times_are_utc_regardless_of_session_time_zone(check):
    # This date and time fall in a daylight saving gap in the session time zone.
    instant = datetime(2021, 9, 26, 2, 50, tzinfo=UTC)
    check(
        lambda time: unix_seconds(parsing.combine_date_time(lit(instant.date()), time)),
        {"02:50:00": instant.timestamp()}
        | rejected("24:00:00", "02:50", "02:50:60", "\\N"),
    )
    check(
        lambda timestamp_ntz: unix_seconds(parsing.as_utc_instant(timestamp_ntz)),
        {instant.replace(tzinfo=None): instant.timestamp()},
        "timestamp_ntz",
    )


def test_csv_fields(check):
    long_text = 'a"b,' * 20_000
    check(
        csv_fields,
        {
            ",a,,": ["", "a", "", ""],
            '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
            ' a , "b",c"d': [" a ", ' "b"', 'c"d'],
            '"' + long_text.replace('"', '""') + '"': [long_text],
        },
    )


def test_parse_json_document_requires_exactly_one_valid_value(check):
    check(
        lambda text: json_text.json_type(json_text.parse_json_document(text)),
        {
            ' {"a": 1}\n': "object",
            "[]": "array",
            '"1"': "string",
            "1.5": "number",
            "null": "null",
        }
        | rejected(
            "{} x", "{}{}", "{},{}", "{}]", "{},1]", '{"a":', "{'a': 1}", "NaN", ""
        ),
    )


def test_json_integers_may_be_quoted_but_not_fractional(check):
    check(
        lambda text: json_text.cast_json_value(
            json_text.parse_json_document(text), "int"
        ),
        {"7": 7, '"-7"': -7}
        | rejected("7.0", "7e0", '"7.0"', '" 7"', "true", "[7]", "2147483648"),
    )


def test_name_key_normalizes_unicode_case_and_spaces_but_keeps_accents(check):
    check(
        name_key,
        {" ZOÉ   Ray ": "zoé ray", "Zoé Ray": "zoé ray", "Zoe\tRay": "zoe\tray"},
    )


def test_magnitude_bucket_is_monotonic(spark):
    values = [-1e300, -5.0, -1e-9, 0.0, 0.5, 1.0, 1.001, 2.0, 1e12, float("inf")]
    input_df = create_df(spark, "value double", *((value,) for value in values))
    buckets = [
        bucket
        for (bucket,) in input_df.select(magnitude_bucket(col("value"))).collect()
    ]
    assert buckets == sorted(buckets) and len(set(buckets)) > 6
