"""Strict parsers from cleaned text to typed values.

Each parser returns null for invalid input and never fails a job. Spark's built-in casts are too
permissive (``12d``, ``NaN``, a bare year), so input is always validated against a regex first.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, regexp_replace, replace, substring, when

from worksledger.functions.numeric import is_finite

# The publisher's boolean literals, and its sentinel value for a missing date.
TRUE_VALUES = ("true", "t", "1", "yes")
FALSE_VALUES = ("false", "f", "0", "no")
SENTINEL_DATE = "1900-01-01"

NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d++)?)?"
_OFFSET = rf"[+-]{_HOUR_MINUTE}"
PLAIN_ISO_PATTERN = rf"\A{_YEAR}-\d\d-\d\d(?:{_TIME})?\z"
FLEXIBLE_ISO_PATTERN = (
    rf"\A({_YEAR})(-?)(\d\d)\2(\d\d)(?:({_TIME})(?:Z|({_OFFSET}))?)?\z"
)
MONTH_FIRST_PATTERN = (
    rf"\A(\d\d)/(\d\d)/({_YEAR}) ((?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d) (?i:[AP]M)\z"
)


def parse_plain_number(text: Column) -> Column:
    """Parse a finite double from digits with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(NUMBER) & is_finite(number), number)


def _remove_commas(text: Column) -> Column:
    return replace(text, lit(","))


def parse_number(text: Column) -> Column:
    """Parse a number like ``parse_plain_number``, ignoring commas in any position."""
    return parse_plain_number(_remove_commas(text))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer in any numeric format: ``2,022``, ``2022.0``, ``2.022e3``."""
    magnitude = F.abs(parse_number(text))
    # Doubles lose precision on large integers, so take the final value from a decimal.
    exact = _remove_commas(text).try_cast("decimal(38,18)")
    return (
        when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))
        .when(magnitude == 0, 0)
        .when(
            magnitude.between(1, 1e19), when(exact % 1 == 0, exact.try_cast("bigint"))
        )
    )


def parse_boolean(text: Column) -> Column:
    """Parse one of the known boolean literals, ignoring case."""
    return when(_matches_any_word(text, TRUE_VALUES), True).when(
        _matches_any_word(text, FALSE_VALUES), False
    )


def _matches_any_word(text: Column, words: tuple[str, ...]) -> Column:
    return text.rlike(rf"(?i)\A(?:{'|'.join(words)})\z")


def parse_datetime(text: Column) -> Column:
    """Parse ISO 8601 or ``MM/dd/yyyy hh:mm:ss AM`` text into a timestamp without time zone.

    Fractional seconds are truncated to microseconds and values with an offset are converted to UTC.
    The session time zone is ignored. The sentinel date is returned as is; see ``sentinel_date_to_null``.
    """
    return (
        when(text.rlike(PLAIN_ISO_PATTERN), text.try_cast("timestamp_ntz"))
        .when(text.rlike(FLEXIBLE_ISO_PATTERN), _parse_iso_to_utc(text))
        .when(text.rlike(MONTH_FIRST_PATTERN), _parse_twelve_hour_timestamp(text))
    )


def _parse_iso_to_utc(text: Column) -> Column:
    local_timestamp = regexp_replace(text, FLEXIBLE_ISO_PATTERN, "$1-$3-$4$5").try_cast(
        "timestamp_ntz"
    )
    offset = when(text.rlike(rf"{_OFFSET}\z"), substring(text, -6, 6)).otherwise(
        "00:00"
    )
    return local_timestamp - offset.try_cast("interval hour to minute")


def _parse_twelve_hour_timestamp(text: Column) -> Column:
    base_timestamp = regexp_replace(text, MONTH_FIRST_PATTERN, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )
    half_day_offset = text.rlike("(?i)PM").cast("int") - text.contains(" 12:").cast(
        "int"
    )
    return base_timestamp + expr("INTERVAL 12 HOURS") * half_day_offset


def is_month_first(text: Column, parsed: Column) -> Column:
    """Check whether ``parse_datetime`` parsed this text using the month-first format."""
    return parsed.isNotNull() & text.contains("/")


def is_placeholder(timestamp: Column) -> Column:
    """Check whether a timestamp falls on the sentinel date used for missing values."""
    return timestamp.cast("date") == expr(f"DATE '{SENTINEL_DATE}'")


def sentinel_date_to_null(timestamp: Column) -> Column:
    """Replace timestamps on the sentinel date with null."""
    return when(~is_placeholder(timestamp), timestamp)


def date_literal(value: date) -> Column:
    """Build a date literal that is independent of the system time zone."""
    return lit(value.isoformat()).cast("date")


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; calling ``lit`` directly would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")
