"""Column expressions for strict number text and finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal as written in record and statistics files: optional sign,
# digits with an optional fraction, optional exponent and nothing else.
DECIMAL_TEXT = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

INFINITY = float("inf")


def is_decimal_text(text: Column) -> Column:
    """True when the whole string is one strict decimal number."""
    return text.rlike(rf"^{DECIMAL_TEXT}\z")


def is_finite(value: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(INFINITY))


def is_whole(value: Column) -> Column:
    """True when a finite double has no fractional part."""
    return F.rint(value) == value


def to_bigint(text: Column, value: Column) -> Column:
    """Exact BIGINT for integer text, else the whole double; null when out of range."""
    return F.coalesce(text.try_cast("bigint"), value.try_cast("bigint"))


def strip_line_end(text: Column) -> Column:
    """Remove trailing spaces, tabs, carriage returns and line feeds (byte-level, no regex)."""
    return F.rtrim(text, F.lit(" \t\r\n"))


def strip_white(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def utc_date(timestamp: Column) -> Column:
    """The UTC date of a timestamp, whatever time zone the session shows."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))
