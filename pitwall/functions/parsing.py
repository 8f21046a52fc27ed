"""Strict parsers for raw string columns.

A plain cast trims whitespace and accepts partial dates, and in ANSI mode it fails the job on an
invalid value. These functions accept only the specified format and return null for anything else.
None depends on the session time zone or ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    substring_index,
    translate,
    when,
)

# Strings the provider uses for missing values.
NULL_MARKERS = ("", "\\N")

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + r"([eE][+-]?[0-9]+)?"
_SECONDS_PATTERN = r"[0-9]+(\.[0-9]+)?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"
_CLOCK_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_LAP_TIME_PATTERN = r"[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches, without ignoring a final newline as ``$`` does."""
    return text.rlike(rf"\A(?:{pattern})\z")


def missing_as_null(text: Column) -> Column:
    """Replace empty strings and the provider's null marker with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as an integer that fits ``sql_type``."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast(sql_type))


def parse_float(text: Column, sql_type: str = "double") -> Column:
    """Parse a number with an optional fraction and exponent as a finite ``sql_type`` value."""
    number = text.try_cast(sql_type)
    return when(
        is_full_match(text, SCIENTIFIC_PATTERN) & (F.abs(number) < float("inf")), number
    )


def parse_seconds(text: Column) -> Column:
    """Parse a duration in seconds, such as ``23.456``, as a float."""
    return when(is_full_match(text, _SECONDS_PATTERN), text.try_cast("float"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_or_day_first_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd or dd/MM/yyyy format."""
    return parse_iso_date(
        regexp_replace(text, rf"\A{_DAY_FIRST_DATE_PATTERN}\z", "$3-$2-$1")
    )


def parse_lap_time(text: Column) -> Column:
    """Parse a lap time in m:ss.fff or mm:ss.fff format into milliseconds."""
    minutes = substring_index(text, ":", 1).try_cast("int")
    milliseconds = translate(substring_index(text, ":", -1), ".", "").try_cast("int")
    return when(is_full_match(text, _LAP_TIME_PATTERN), minutes * 60_000 + milliseconds)


def combine_date_time(date: Column, time: Column) -> Column:
    """Combine ``date`` and ``time`` (HH:mm:ss) into a timestamp, interpreting them as UTC."""
    iso_timestamp = concat(date.cast("string"), lit("T"), time, lit("Z"))
    return when(
        is_full_match(time, _CLOCK_TIME_PATTERN), iso_timestamp.try_cast("timestamp")
    )


def as_utc_instant(timestamp_ntz: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC. A plain cast would use the session time zone."""
    return concat(timestamp_ntz.cast("string"), lit("Z")).try_cast("timestamp")
