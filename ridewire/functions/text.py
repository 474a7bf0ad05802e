"""Text, number and time expressions shared by the decoders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: in Java, $ also matches before a final line break.
# A decimal number with optional sign, fraction and exponent ("4.5", "-73.96", "1e9").
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer with optional sign ("120"; not "120.0").
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The exact ride time layout yyyy-MM-dd HH:mm:ss.
RIDE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: str | Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def has_visible_char(text: str | Column) -> Column:
    """true when the text holds a character above U+0020.

    This is the blank test of the ride topic: empty text, spaces, tabs, newlines and
    U+0000 alone are blank, while U+00A0 is not.  Null text gives false.
    """
    t = _col(text)
    return F.coalesce(t.rlike(r"[^\x00-\x20]"), F.lit(False))


def is_blank(text: str | Column) -> Column:
    """true for null text or text with no character above U+0020."""
    return ~has_visible_char(text)


def decimal_float(text: str | Column) -> Column:
    """The text as a 32-bit float when it is a decimal number, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))


def integer_of(text: str | Column, dtype: str = "bigint") -> Column:
    """The text as an integer of ``dtype`` when it is an in-range integer, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))


def parse_ride_time(text: str | Column) -> Column:
    """A ride time text as a UTC timestamp, or null unless it is exactly
    yyyy-MM-dd HH:mm:ss and a real calendar time.

    The offset is spelled out in the parsed text, so the result does not depend on the
    session time zone.
    """
    t = _col(text)
    return F.when(
        t.rlike(RIDE_TIME_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def epoch_millis(ts: str | Column) -> Column:
    """Milliseconds since the epoch of a timestamp column."""
    return F.unix_millis(_col(ts))


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def day_of(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def hour_of_day(ts: str | Column) -> Column:
    """The UTC hour 0-23 of a timestamp."""
    return (F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24))).cast("int")
