"""The forecast recovers a noise-free trend with a weekly pattern exactly
and beats a flat mean on held-out days of the delivery data."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from adlytics.operators.forecast import forecast_daily
from adlytics.plans import delivery

WEEKLY = [0, 50, 40, 30, 20, 10, -80]  # made-up weekday effects, Monday to Sunday


def _value(d: dt.date) -> float:
    t = (d - dt.date(2025, 1, 1)).days
    return 1000 + 5 * t + WEEKLY[d.weekday()]


def test_recovers_trend_and_weekdays(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(28)]
    daily = spark.createDataFrame([(d, int(_value(d))) for d in days], "date date, y bigint")
    out = forecast_daily(daily, "y", horizon=7).collect()
    ahead = [r for r in out if r["is_forecast"]]
    assert [r["date"] for r in ahead] == [days[-1] + dt.timedelta(days=i) for i in range(1, 8)]
    for r in out:
        assert math.isclose(r["forecast"], _value(r["date"]), rel_tol=1e-6)


def test_beats_flat_mean_on_held_out_days(spark, data_root):
    daily = delivery.daily_impressions(spark, os.path.join(data_root, "sf0.1")).filter(F.col("date").isNotNull())
    rows = sorted(daily.collect())
    train, test = rows[:23], rows[23:]
    train_df = spark.createDataFrame(train, daily.schema)
    pred = {r["date"]: r["forecast"] for r in forecast_daily(train_df, "daily_impressions", len(test)).collect() if r["is_forecast"]}
    mean = sum(r["daily_impressions"] for r in train) / len(train)
    err_model = sum(abs(pred[r["date"]] - r["daily_impressions"]) for r in test)
    err_flat = sum(abs(mean - r["daily_impressions"]) for r in test)
    assert err_model < err_flat
