"""Strict parsers for downloaded text.

Spark's casts are lenient: they accept the truncated `2025-01-01 0` as a timestamp and `1e3` as a number.
Each parser here accepts a single format and returns null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, split, substr, when

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def plain_decimal(text: Column) -> Column:
    return _cast_if_matches(text, r"-?[0-9]+(?:\.[0-9]+)?", "double")


def parse_whole_number(text: Column) -> Column:
    return _cast_if_matches(text, r"-?[0-9]+", "double")


def hour_of_day(text: Column) -> Column:
    """Parse an hour from 1 to 24, allowing leading zeros."""
    return _cast_if_matches(text, r"0*(?:[1-9]|1[0-9]|2[0-4])", "int")


def iso_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _cast_if_matches(text, _DATE, "date")


def parse_iso_minute(text: Column) -> Column:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm format."""
    return _cast_if_matches(
        text, _DATE + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]", "timestamp_ntz"
    )


def strip_bom(text: Column) -> Column:
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def split_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF after stripping any byte order mark."""
    return split(strip_bom(text), r"\r?\n")


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that it is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which would repeat the parsing.
    It never pushes a filter below a generator whose output the filter depends on.
    """
    return explode(array(expr))
