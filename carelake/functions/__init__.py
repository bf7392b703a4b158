"""Column expressions shared by the operators. All are Spark built-ins."""

from carelake.functions.columns import (
    as_column,
    calendar_days,
    epoch_micros,
    parse_float32,
    parse_time,
    ratio_or_zero,
    utc_day,
    whole_years,
)
from carelake.functions.hashing import group_bucket

__all__ = [
    "as_column", "calendar_days", "epoch_micros", "parse_float32",
    "parse_time", "ratio_or_zero", "utc_day", "whole_years", "group_bucket",
]
