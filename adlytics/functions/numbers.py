"""Arithmetic that gives NULL instead of failing on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when either is NULL or the
    denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_share(part: Column, total: Column, digits: int = 4) -> Column:
    """``part / total * 100`` rounded half up to ``digits`` places; NULL when
    either is NULL or the total is zero."""
    return F.round(safe_ratio(part, total) * F.lit(100.0), digits)
