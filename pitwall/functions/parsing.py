"""Typed values out of text columns, NULL where the text does not parse."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_from_text(col, digits: int = 10, to: str = "int") -> Column:
    """Whole number from text with at most ``digits`` digits (rounded half up), else NULL."""
    value = F.trim(_as_col(col)).try_cast(DecimalType(digits, 0))
    return value.try_cast(to)


def bounded_int(col, digits: int) -> Column:
    """An integer column kept only when it fits in ``digits`` digits."""
    return _as_col(col).try_cast(DecimalType(digits, 0)).try_cast("int")


def decimal_from_text(col, precision: int, scale: int) -> Column:
    """Decimal from text or a number, rounded half up to ``scale``; NULL when it does not fit."""
    c = _as_col(col)
    return c.try_cast(DecimalType(precision, scale))


def date_from_text(col) -> Column:
    """A ``yyyy-MM-dd`` date; NULL when the text is not a valid date."""
    return F.try_to_date(_as_col(col), "yyyy-MM-dd")


def time_of_day_text(col) -> Column:
    """A valid ``HH:mm:ss`` time of day, re-written as ``HH:mm:ss``; else NULL."""
    parsed = F.try_to_timestamp(_as_col(col), F.lit("HH:mm:ss"))
    return F.date_format(parsed, "HH:mm:ss")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime``, read as written (no time-zone conversion)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
