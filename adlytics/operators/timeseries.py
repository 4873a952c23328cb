"""Daily series: totals per day, moving averages, day-over-day change and
weekday labels.

Series windows run on already aggregated rows (one per day or per key and
day), never on the records themselves, so a window without a partition
holds one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.dates import weekday_name
from adlytics.functions.numbers import safe_ratio


def daily_totals(
    df: DataFrame, measures: dict[str, str], day: str = "date", keys: Sequence[str] = ()
) -> DataFrame:
    """One row per day (and per ``keys``), summing each measure:
    ``measures`` maps output name to input column. A NULL day is one day."""
    return df.groupBy(*keys, day).agg(*[F.sum(src).alias(out) for out, src in measures.items()])


def moving_average(
    df: DataFrame,
    measure: str,
    name: str = "moving_avg",
    order: str = "date",
    preceding: int = 7,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Mean of ``measure`` over each row and the ``preceding`` rows before it
    in ``order`` (NULL first), within ``partition``.

    The frame counts rows, not calendar days: missing days are not filled
    and the frame reaches across gaps. ``preceding=7`` gives 8 rows.
    """
    w = (
        Window.partitionBy(*partition)
        .orderBy(F.col(order).asc_nulls_first())
        .rowsBetween(-preceding, Window.currentRow)
    )
    return df.withColumn(name, F.avg(measure).over(w))


def calendar_moving_average(
    df: DataFrame, measure: str, name: str, day: str = "date", days: int = 7
) -> DataFrame:
    """Mean of ``measure`` over the rows whose day lies within the ``days``
    calendar days ending at each row's day. Days without rows add nothing."""
    w = Window.orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), Window.currentRow)
    return df.withColumn(name, F.avg(measure).over(w))


def change_from_previous(
    df: DataFrame, measure: str, order: str = "date", prefix: str = "previous"
) -> DataFrame:
    """Add the previous row's ``order`` and ``measure`` values, the difference
    and the difference in percent of the previous value (NULL for a zero)."""
    w = Window.orderBy(F.col(order).asc_nulls_first())
    prev_day = f"{prefix}_{order}"
    prev_val = f"{prefix}_{measure.removeprefix('daily_')}"
    return (
        df.withColumn(prev_day, F.lag(order).over(w))
        .withColumn(prev_val, F.lag(measure).over(w))
        .withColumn("change", F.col(measure) - F.col(prev_val))
        .withColumn("change_pct", safe_ratio(F.col("change"), F.col(prev_val)) * F.lit(100.0))
    )


def with_weekday(df: DataFrame, day: str = "date", name: str = "day_of_week") -> DataFrame:
    """Add the full English weekday name of ``day``."""
    return df.withColumn(name, weekday_name(F.col(day)))


def weekday_profile(
    daily: DataFrame, measures: dict[str, str], weekday: str = "day_of_week"
) -> DataFrame:
    """Per weekday: the number of days and the mean of each daily measure
    (``measures`` maps output name to input column)."""
    return daily.groupBy(weekday).agg(
        F.count(F.lit(1)).alias("days"), *[F.avg(src).alias(out) for out, src in measures.items()]
    )
