"""Typed parsing, calendar arithmetic and safe division as Column expressions.

Everything here compiles to JVM expressions inside whole-stage codegen; nothing
calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.specs import TIME_FORMAT

_MICROS_PER_DAY = 86_400_000_000


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """Text in exactly ``fmt`` read as a UTC instant; anything else is null.

    The strict datetime parser rejects impossible dates (Feb 30, month 13,
    0000-00-00), other layouts and stray blanks. Appending an explicit zone
    makes the instant independent of the session time zone.
    """
    text = as_column(c)
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))


def to_timestamp_column(c: str | Column, dtype: T.DataType) -> Column:
    """Bring a time column of any supported type to a UTC ``timestamp``."""
    col = as_column(c)
    if isinstance(dtype, T.StringType):
        return parse_time(col)
    if isinstance(dtype, T.TimestampType):
        return col
    if isinstance(dtype, T.TimestampNTZType):
        # A zone-less wall-clock time is taken as UTC.
        return F.timestamp_micros(epoch_micros(col, dtype))
    if isinstance(dtype, T.DateType):
        return F.timestamp_micros(F.unix_date(col).cast("bigint") * F.lit(_MICROS_PER_DAY))
    raise TypeError(f"cannot read {dtype.simpleString()} as a timestamp")


def epoch_micros(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Microseconds since 1970-01-01 UTC of a timestamp or zone-less timestamp."""
    col = as_column(c)
    if isinstance(dtype, T.TimestampNTZType):
        # Built from its parts: a difference of times would use the session's time zone.
        seconds = F.hour(col) * 3600 + F.minute(col) * 60 + F.extract(F.lit("SECOND"), col)
        return F.unix_date(col.cast("date")).cast("bigint") * _MICROS_PER_DAY + (seconds * 1_000_000).cast("bigint")
    return F.unix_micros(col)


def utc_day(c: str | Column) -> Column:
    """Calendar day number (days since 1970-01-01) of a timestamp, in UTC."""
    return F.floor(F.unix_micros(as_column(c)) / F.lit(_MICROS_PER_DAY)).cast("int")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (UTC).

    Like ``datediff(end, start)`` on dates, but independent of the session
    time zone.
    """
    return utc_day(end) - utc_day(start)


def whole_years(days: str | Column) -> Column:
    """Days divided by 365.25, truncated toward zero."""
    return (as_column(days) / F.lit(365.25)).cast("int")


def parse_float32(c: str | Column) -> Column:
    """Text read as a 32-bit float, widened to double; unparseable text is null."""
    return as_column(c).try_cast("float").cast("double")


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, or 0.0 when the divisor is zero or null."""
    return F.coalesce(F.try_divide(as_column(num).cast("double"), as_column(den).cast("double")), F.lit(0.0))

