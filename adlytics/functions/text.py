"""Strict checks of field text and small text builders.

The checks accept text exactly as written: no trimming, no locale forms.
A value must also convert, so an integer must fit its width and a timestamp
must name a real calendar time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
_DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def is_int32_text(text: Column) -> Column:
    """Signed decimal integer within 32 bits."""
    return text.rlike(_INTEGER_SHAPE) & text.try_cast("int").isNotNull()


def is_int64_text(text: Column) -> Column:
    """Signed decimal integer within 64 bits."""
    return text.rlike(_INTEGER_SHAPE) & text.try_cast("bigint").isNotNull()


def is_double_text(text: Column) -> Column:
    """Finite decimal number, exponent allowed (no NaN or Infinity)."""
    value = text.try_cast("double")
    return (
        text.rlike(_DECIMAL_SHAPE)
        & value.isNotNull()
        & (F.abs(value) < F.lit(float("inf")))
    )


def is_timestamp_text(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with an optional fraction of seconds, naming a
    real calendar time."""
    return text.rlike(_TIMESTAMP_SHAPE) & text.try_cast("timestamp_ntz").isNotNull()


def strip_one_suffix(text: Column, suffix: str) -> Column:
    """``text`` without one trailing ``suffix``, if it has one."""
    return F.when(
        text.endswith(suffix), text.substr(F.lit(1), F.length(text) - F.lit(len(suffix)))
    ).otherwise(text)


def pair_label(first: Column, second: Column, template: str = "Site: %s, AdType: %s") -> Column:
    """Label two ids in plain decimal, a NULL id written as ``null``."""
    return F.format_string(
        template,
        F.coalesce(first.cast("string"), F.lit("null")),
        F.coalesce(second.cast("string"), F.lit("null")),
    )
