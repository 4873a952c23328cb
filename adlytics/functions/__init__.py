"""Column expressions built only from Spark's built-in functions."""

from adlytics.functions.dates import calendar_day, day_text, strict_day, weekday_name
from adlytics.functions.numbers import percent_share, safe_ratio
from adlytics.functions.text import (
    is_double_text,
    is_int32_text,
    is_int64_text,
    is_timestamp_text,
    pair_label,
    strip_one_suffix,
)

__all__ = [
    "calendar_day",
    "day_text",
    "strict_day",
    "weekday_name",
    "percent_share",
    "safe_ratio",
    "is_double_text",
    "is_int32_text",
    "is_int64_text",
    "is_timestamp_text",
    "pair_label",
    "strip_one_suffix",
]
