"""Unusual days and lasting changes in daily series, one series per site.

A series covers every date that any site has, with 0 where the site was silent.
Its length is the number of dates, so one series always fits into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.columns import DATE, IMPRESSIONS


def full_series(rows: DataFrame, key: str = "site_id", measure: str = IMPRESSIONS, name: str = "daily_impressions") -> DataFrame:
    """`key`, `date` and the day's sum of `measure` for each key and every date that occurs; 0 without records.

    Rows whose key or date is null are left out.
    """
    daily = rows.where(F.col(key).isNotNull() & F.col(DATE).isNotNull()).groupBy(key, DATE).agg(F.sum(measure).alias("_sum"))
    held = daily.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(DATE, F.coalesce("_sum", F.lit(0))))).alias("_days"))
    dates = daily.agg(F.collect_set(DATE)).scalar()
    days = held.select(key, "_days", F.explode(dates).alias(DATE))
    return days.select(key, DATE, F.coalesce(F.try_element_at("_days", F.col(DATE)), F.lit(0)).cast("long").alias(name))


def unusual_days(series: DataFrame, key: str = "site_id", measure: str = "daily_impressions", times: float = 5) -> DataFrame:
    """The days whose value is more than `times` the key's usual spread away from its usual value.

    The usual value is the median, and the spread the median distance from it;
    both are exact. With a spread of 0, every other value is unusual.
    """
    same = Window.partitionBy(key)
    off = F.abs(F.col(measure) - F.col("typical_impressions"))
    found = series.withColumn("typical_impressions", F.median(measure).over(same)).withColumn("_off", off)
    found = found.withColumn("spread", F.median("_off").over(same)).where(F.col("_off") > times * F.col("spread"))
    return found.drop("_off")


def cuts(values: np.ndarray, shortest: int = 7) -> list[int]:
    """Where the logarithm of a series moves to another level: the cuts that cost least.

    Stretches of at least `shortest` values cost their squared distance from their
    mean, and each cut twice the logarithm of the length times the noise between
    neighbours. Of equal ways, the one with fewer, then earlier cuts is taken.
    """
    y = np.log1p(np.maximum(values, 0).astype(float))
    n = len(y)
    if n < 2 * shortest:
        return []
    penalty = 2 * np.log(n) * (np.diff(y) ** 2).mean() / 2
    sums, squares = (np.append(0, np.cumsum(v)) for v in (y - y.mean(), (y - y.mean()) ** 2))
    # (cost, cuts, next cut) of the best way from each place to the end.
    best: list[tuple[float, int, int]] = [(np.inf, 0, n)] * (n + 1)
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        chosen = (float(spread[-1]), 0, n)
        for end, cost in zip(ends[:-1].tolist(), spread.tolist()):
            rest = best[end]
            total, count = cost + penalty + rest[0], rest[1] + 1
            equal = abs(total - chosen[0]) <= 1e-9
            if total < chosen[0] - 1e-9 or equal and (count, end) < chosen[1:]:
                chosen = (total, count, end)
        best[start] = chosen
    found, at = [], best[0][2]
    while at < n:
        found.append(at)
        at = best[at][2]
    return found


def level_shifts(series: DataFrame, key: str = "site_id", measure: str = "daily_impressions", shortest: int = 7) -> DataFrame:
    """The dates on which a key's series moved to a lastingly higher or lower level.

    Returns `key`, `date` (the first of the new level), and `level_before` and
    `level_after`, the means of the stretches around it. See `cuts`.
    """

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(DATE, ignore_index=True)
        values = rows[measure].to_numpy()
        found = cuts(values, shortest)
        levels = [part.mean() for part in np.split(values, found)]
        return pd.DataFrame(
            {key: rows[key].iloc[found], DATE: rows[DATE].iloc[found], "level_before": levels[:-1], "level_after": levels[1:]}
        )

    kind = dict(series.dtypes)[key]
    return series.groupBy(key).applyInPandas(shifts, f"{key} {kind}, {DATE} date, level_before double, level_after double")
