"""Cleaning: drop constant columns, cut time to the day, remove duplicates.

The order of :func:`clean` matters. Duplicates are removed *after* the time
is cut to the day and the constant columns are gone, so rows that differ
only in time of day, or only in a dropped column, become one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adlytics.columns import CONSTANT_COLUMNS, DATE
from adlytics.functions.dates import DAY_TIME_PATTERN, calendar_day


def drop_columns(df: DataFrame, names: Sequence[str] = CONSTANT_COLUMNS) -> DataFrame:
    """Remove ``names``, whatever they hold; a name that is absent is ignored.
    Every row and every other column stays as it is."""
    return df.drop(*names)


def normalize_date(
    df: DataFrame, column: str = DATE, pattern: str = DAY_TIME_PATTERN
) -> DataFrame:
    """Replace ``column`` by its calendar day, in place.

    Timestamps are cut to their day. Text is parsed with ``pattern`` and
    becomes NULL when it does not fit, rather than failing the job.
    """
    data_type = df.schema[column].dataType
    return df.withColumn(column, calendar_day(df[column], data_type, pattern))


def dedupe(df: DataFrame) -> DataFrame:
    """Keep each distinct row once, comparing all columns, NULL equal to NULL.

    Planned as a hash aggregate over all columns: each map task first drops
    the copies it holds, so a row repeated very many times costs one shuffled
    row per task, not one per copy.
    """
    return df.dropDuplicates()


def clean(
    df: DataFrame,
    drop: Sequence[str] = CONSTANT_COLUMNS,
    date_column: str = DATE,
    pattern: str = DAY_TIME_PATTERN,
) -> DataFrame:
    """Drop ``drop``, cut ``date_column`` to its day, then remove duplicates."""
    return dedupe(normalize_date(drop_columns(df, drop), date_column, pattern))
