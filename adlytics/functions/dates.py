"""Date expressions: calendar days, weekday names and strict day parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Text of exactly ``YYYY-MM-DD HH:MM:SS`` with two-digit parts.
_DAY_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def calendar_day(col: Column, data_type: T.DataType, pattern: str = DAY_TIME_PATTERN) -> Column:
    """The calendar day of ``col``.

    Timestamps are cut to their day (a TIMESTAMP_NTZ by its wall clock, a
    TIMESTAMP in the session time zone). Text is parsed with ``pattern`` and
    gives NULL, not an error, when it does not fit.
    """
    if isinstance(data_type, T.StringType):
        return F.try_to_date(col, pattern)
    if isinstance(data_type, T.DateType):
        return col
    return F.to_date(col)


def strict_day(text: Column) -> Column:
    """Calendar day of text that is exactly ``yyyy-MM-dd HH:mm:ss`` and names a
    real time; NULL for anything else (fractions, a date alone, April 31)."""
    return F.when(text.rlike(_DAY_TIME_SHAPE), F.try_to_date(text, DAY_TIME_PATTERN))


def weekday_name(day: Column) -> Column:
    """Full English weekday name, such as ``Monday``; NULL for NULL."""
    return F.date_format(day, "EEEE")


def day_text(day: Column) -> Column:
    """ISO text ``YYYY-MM-DD`` of a date; NULL for NULL."""
    return F.date_format(day, "yyyy-MM-dd")
