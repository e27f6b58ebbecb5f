"""Strict conversions from raw text.

Each converter returns the typed value, or raises an error naming the column and the
offending text when a non-NULL value does not convert. The ``*_fails`` predicates state
the same rules as booleans so that a load can be validated before the strict job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted incident and update time formats: US style with a 12-hour clock, and ISO.
US_TIMESTAMP = "MM/dd/yyyy hh:mm:ss a"
ISO_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"

# Exact coordinates: 9 integer and 9 fractional digits.
COORDINATE_TYPE = "decimal(18,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(raw: Column, typed: Column, label: str) -> Column:
    """``typed``, or an error naming the column and text when a non-NULL ``raw`` gave NULL.

    Written as a coalesce so the conversion is evaluated once per value.
    """
    message = F.concat(F.lit(f"cannot convert {label}: '"), raw, F.lit("'"))
    return F.coalesce(typed, F.when(raw.isNotNull(), F.raise_error(message)))


def try_integer(c: str | Column) -> Column:
    """32-bit integer from text with surrounding blanks ignored; NULL when it does not fit."""
    return F.trim(_col(c)).try_cast("int")


def integer_fails(c: str | Column) -> Column:
    raw = _col(c)
    return raw.isNotNull() & try_integer(raw).isNull()


def to_integer(c: str | Column, label: str = "integer") -> Column:
    return _strict(_col(c), try_integer(c), label)


# Text of a number with at most 9 significant fractional digits (trailing zeros allowed).
_EXACT_DECIMAL = r"^\s*[+-]?[0-9]*(\.[0-9]{0,9}0*)?\s*$"


def try_coordinate(c: str | Column) -> Column:
    """Exact decimal(18,9); NULL when the text is no number or would need rounding.

    The cast rejects text that is no number or has more than 9 integer digits; the
    pattern rejects fractional digits the cast would round away.
    """
    raw = _col(c)
    return F.when(raw.rlike(_EXACT_DECIMAL), raw.try_cast(COORDINATE_TYPE))


def coordinate_fails(c: str | Column) -> Column:
    raw = _col(c)
    return raw.isNotNull() & try_coordinate(raw).isNull()


def to_coordinate(c: str | Column, label: str = "coordinate") -> Column:
    return _strict(_col(c), try_coordinate(c), label)


def try_wall_clock(c: str | Column) -> Column:
    """Wall-clock time (timestamp_ntz) from either accepted format; NULL when neither fits.

    Text with a '/' is read in the US format, other text as ISO, so each value is parsed once.

    Parsing goes through the session zone, which ``prepare_session`` pins to UTC, so the
    round trip to a zone-less timestamp is exact.
    """
    raw = _col(c)
    parsed = F.when(raw.contains("/"), F.try_to_timestamp(raw, F.lit(US_TIMESTAMP))).otherwise(
        F.try_to_timestamp(raw, F.lit(ISO_TIMESTAMP)))
    return parsed.cast("timestamp_ntz")


def wall_clock_fails(c: str | Column) -> Column:
    raw = _col(c)
    return raw.isNotNull() & try_wall_clock(raw).isNull()


def to_wall_clock(c: str | Column, label: str = "timestamp") -> Column:
    return _strict(_col(c), try_wall_clock(c), label)


def text_flag(c: str | Column) -> Column:
    """True only for the exact text 'true', false for any other text, NULL for NULL."""
    return _col(c) == F.lit("true")
