"""Strict string parsers. Each returns null unless the input exactly matches the expected format.

Spark's casts alone are too lenient for validation: they accept padding, `1d`, `0x1p3` and `2025-1`.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from lotwise.functions.money import is_finite
from lotwise.functions.text import empty_as_null

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(matches_fully(text, r"[+-]?\d++"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return when(matches_fully(text, DECIMAL_PATTERN) & is_finite(number), number)


def parse_float(text: Column) -> Column:
    """Parse a decimal number, or a case-insensitive, optionally signed `inf`, `infinity` or `nan`.

    Numbers that overflow become infinite.
    """
    is_numeric = matches_fully(text, rf"{DECIMAL_PATTERN}|(?i:[+-]?inf(?:inity)?)")
    return when(is_numeric, text.try_cast("double")).when(
        matches_fully(text, r"(?i:[+-]?nan)"), math.nan
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(matches_fully(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """A real time like 2025-01-31T09:00:00Z, with an optional fraction of a second."""
    pattern = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z"
    return when(matches_fully(text, pattern), text.try_cast("timestamp_ntz"))


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse a timestamp such as 31.01.2025 09:00:00. Zero padding is optional in all fields except the year."""
    pattern = r"(\d\d?)\.(\d\d?)\.(?!0000)(\d{4}) (\d\d?:\d\d?:\d\d?)"
    return when(
        matches_fully(text, pattern),
        regexp_replace(text, pattern, "$3-$2-$1 $4").try_cast("timestamp_ntz"),
    )


def parse_keyword(text: Column, mapping: Mapping[str, object]) -> Column:
    """Map a keyword to its value using a case-insensitive lookup.

    The common capitalised form is looked up directly. Text is only case-folded if that lookup misses.
    """
    variants = {
        to_case(keyword): value
        for to_case in (str.capitalize, str.lower)
        for keyword, value in mapping.items()
    }
    lookup_map = create_map(
        *(lit(item) for entry in variants.items() for item in entry)
    )
    letters = "".join(sorted(set("".join(mapping).lower())))
    lowercased = translate(text, letters.upper(), letters)
    return coalesce(
        try_element_at(lookup_map, text), try_element_at(lookup_map, lowercased)
    )


def parse_boolean(text: Column) -> Column:
    """Parse `true` or `false`, ignoring case."""
    return parse_keyword(text, {"true": True, "false": False})


_PARSERS = {
    "string": empty_as_null,
    "boolean": parse_boolean,
    "bigint": parse_integer,
    "double": parse_decimal,
    "date": parse_date,
    "timestamp_ntz": parse_utc_time,
}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the Spark type named by `data_type`."""
    return _PARSERS[data_type](text)


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))
