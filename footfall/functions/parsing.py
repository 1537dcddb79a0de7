"""Timestamp and number parsers for raw strings. Invalid input yields null, never an error."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schema import DOUBLE_FIELDS, INTEGER_FIELDS

# Spark's casts are too permissive ("2024", "NaN", "30d"), so validate the format first.
ISO_TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)? *\z"
DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
# Matches decimals past the 15th significant digit, which could make a double round up.
_EXCESS_DECIMALS_PATTERN = r"^([^1-9eE]*+(?:\d\.?+){15})(?<=\.\d{0,400})\d++"


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp. Defaults to UTC, regardless of the session time zone."""
    trimmed = F.trim(text)
    is_date = F.octet_length(trimmed) == len("YYYY-MM-DD")
    has_zone = trimmed.endswith("Z") | F.substring(trimmed, -len("+hh:mm"), 1).isin(
        "+", "-"
    )
    suffix = F.when(is_date, "T00:00:00Z").when(has_zone, "").otherwise("Z")
    return F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.concat(trimmed, suffix).try_cast("timestamp_ltz"),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal string, with optional sign, fraction and exponent, as a double."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: Column) -> Column:
    """Parse a number and truncate it toward zero. Returns null outside the signed 32-bit range."""
    may_lose_precision = F.octet_length(text) > 15
    truncated = F.when(
        may_lose_precision, F.regexp_replace(text, _EXCESS_DECIMALS_PATTERN, "$1")
    ).otherwise(text)
    return F.when(
        text.rlike(DECIMAL_PATTERN), truncated.try_cast("double").try_cast("int")
    )


FIELD_PARSERS = {
    "timestamp": parse_time,
    **dict.fromkeys(DOUBLE_FIELDS, parse_number),
    **dict.fromkeys(INTEGER_FIELDS, parse_integer),
}


@cache
def parsed(field: str) -> Column:
    """Parse a raw timestamp or numeric event field with its registered parser."""
    return FIELD_PARSERS[field](F.col(field))
