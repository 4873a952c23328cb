"""Orders that compete for the same ad unit at the same time.

Many orders are active on a popular unit, but few different periods: they begin
and end on the same days. So orders are not paired with each other. Each period
of dates is compared once with all orders of its unit, and every order that is
active in just that period takes the result, less its own part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.columns import DATE, IMPRESSIONS

#: Orders of a unit that one task compares at a time; a unit with more is shared out.
SHARE = 1000
#: Cells of the tables of periods by orders that are held at once.
CELLS = 1 << 20
#: Less than any sum of impressions.
NONE = np.iinfo(np.int64).min


def daily_orders(clean: DataFrame, unit: str = "ad_unit_id", order: str = "order_id") -> DataFrame:
    """Impressions per unit, order and date. Rows without one of these are left out."""
    known = clean.where(F.col(unit).isNotNull() & F.col(order).isNotNull() & F.col(DATE).isNotNull())
    return known.groupBy(unit, order, DATE).agg(F.coalesce(F.sum(IMPRESSIONS), F.lit(0)).alias(IMPRESSIONS))


def active_periods(daily: DataFrame, quiet_days: int = 7, unit: str = "ad_unit_id", order: str = "order_id") -> DataFrame:
    """The periods in which an order is active on a unit, from its `daily_orders`.

    A period ends where the next date is more than `quiet_days` later.
    """
    own = Window.partitionBy(unit, order).orderBy(DATE)
    starts = F.coalesce(F.datediff(DATE, F.lag(DATE).over(own)) > quiet_days, F.lit(True))
    numbered = daily.withColumn("_starts", starts.cast("int")).withColumn("_period", F.sum("_starts").over(own))
    return numbered.groupBy(unit, order, "_period").agg(
        F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"), F.sum(IMPRESSIONS).alias("impressions")
    ).drop("_period")


def best_orders(daily: pd.DataFrame, periods: pd.DataFrame) -> pd.DataFrame:
    """For each of a unit's `periods`, how many orders are active in it, their impressions and the two largest.

    `daily` has an order's impressions by day, and `until`, the last day of its
    activity before the next row. Days are numbers.
    """
    if daily.empty:
        return periods.assign(orders=0, shown=0, best=0, best_shown=NONE, second=0, second_shown=NONE)
    days = np.unique(np.concatenate([daily["day"], daily["until"], periods["first"], periods["last"]]))
    orders, column = np.unique(daily["order"], return_inverse=True)
    shown, active = (np.zeros((len(days) + 1, len(orders)), np.int64) for _ in range(2))
    start, end = np.searchsorted(days, daily["day"]), np.searchsorted(days, daily["until"])
    np.add.at(shown, (start + 1, column), daily["shown"].to_numpy())
    np.add.at(active, (start, column), 1)
    np.add.at(active, (end + 1, column), -1)
    # Sums of all days before each one, so that a period is the difference of two rows.
    shown = shown.cumsum(axis=0)
    active = np.vstack([np.zeros_like(active[:1]), active.cumsum(axis=0)[:-1].cumsum(axis=0)])
    first, last = np.searchsorted(days, periods["first"]), np.searchsorted(days, periods["last"]) + 1
    found = []
    for i in range(0, len(periods), step := max(1, CELLS // max(1, len(orders)))):
        a, b = first[i : i + step], last[i : i + step]
        among = active[b] > active[a]
        sums = np.where(among, shown[b] - shown[a], NONE)
        every = np.arange(len(a))
        part = {"orders": among.sum(axis=1), "shown": np.where(among, sums, 0).sum(axis=1)}
        for place in ("best", "second"):
            # Of equal sums the first counts, which is the smallest order.
            at = sums.argmax(axis=1)
            part |= {place: orders[at], f"{place}_shown": sums[every, at]}
            sums[every, at] = NONE
        found.append(pd.DataFrame(part))
    return pd.concat([periods.reset_index(drop=True), pd.concat(found, ignore_index=True)], axis=1)


def order_competition(clean: DataFrame, quiet_days: int = 7, unit: str = "ad_unit_id", order: str = "order_id") -> DataFrame:
    """Per active period of an order on a unit, the other orders active there on one of its days.

    Adds how many they are (`competing_orders`), their impressions from the
    period's first to its last date, and the `top_competitor` by these, of equal
    ones the smaller id; null without competitors. `clean` may also be its `daily_orders`.
    """
    daily = daily_orders(clean, unit, order)
    periods = active_periods(daily, quiet_days, unit, order)
    following = F.lead(DATE).over(Window.partitionBy(unit, order).orderBy(DATE))
    until = F.when(F.datediff(following, DATE) <= quiet_days, following).otherwise(F.col(DATE))
    by_day = daily.select(
        F.col(unit).alias("unit"),
        F.col(order).cast("long").alias("order"),
        F.unix_date(DATE).alias("day"),
        F.unix_date(until).alias("until"),
        F.col(IMPRESSIONS).alias("shown"),
    )
    period = [F.col(unit).alias("unit"), F.unix_date("first_date").alias("first"), F.unix_date("last_date").alias("last")]
    counts = periods.groupBy(unit).agg(F.ceil(F.count("*") / SHARE).alias("shares")).withColumnRenamed(unit, "unit")
    shares = F.broadcast(counts)
    dealt = by_day.join(shares, "unit").withColumn("share", F.pmod(F.xxhash64("order"), "shares")).drop("shares")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share")
    wanted = periods.select(*period).distinct().join(shares, "unit").select("unit", "first", "last", every)
    schema = f"unit {dict(by_day.dtypes)['unit']}, first int, last int, share long, orders long, shown long, "
    found = dealt.groupBy("unit", "share").cogroup(wanted.groupBy("unit", "share")).applyInPandas(
        best_orders, schema + "best long, best_shown long, second long, second_shown long"
    )
    # One of the two largest orders may be the period's own.
    largest = [F.collect_list(F.struct(F.col(f"{c}_shown").alias("shown"), (-F.col(c)).alias("id"))) for c in ("best", "second")]
    compared = found.groupBy("unit", "first", "last").agg(
        F.sum("orders").alias("orders"),
        F.sum("shown").alias("shown"),
        F.slice(F.sort_array(F.filter(F.concat(*largest), lambda o: o["shown"] > NONE), asc=False), 1, 2).alias("largest"),
    )
    top = F.get(F.filter("largest", lambda o: o["id"] != -F.col(order).cast("long")), F.lit(0))["id"]
    return periods.select("*", *period).join(compared, ["unit", "first", "last"]).select(
        *periods.columns,
        (F.col("orders") - 1).alias("competing_orders"),
        (F.col("shown") - F.col("impressions")).alias("competing_impressions"),
        (-top).cast(periods.schema[order].dataType).alias("top_competitor"),
    )
