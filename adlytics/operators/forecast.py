"""Forecasting a daily series with a trend and a weekly pattern.

The model is an ordinary least-squares regression of the daily value on the
day index and six weekday indicators (Sunday is the baseline), fitted with
Spark MLlib. It runs on the daily series - one row per day - so its input
does not grow with the records behind it.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WEEKDAYS = range(2, 8)  # Monday to Saturday in dayofweek numbering


def _features(day: Column, origin: Column) -> list[Column]:
    cols = [F.datediff(day, origin).cast("double").alias("_t")]
    cols += [F.when(F.dayofweek(day) == k, 1.0).otherwise(0.0).alias(f"_w{k}") for k in _WEEKDAYS]
    return cols


def forecast_daily(
    daily: DataFrame, measure: str, horizon: int = 7, day: str = "date", name: str = "forecast"
) -> DataFrame:
    """Fit trend plus weekday effects to ``measure`` and forecast ``horizon``
    days after the last day.

    Returns ``(day, measure, name, is_forecast)``: every observed day with
    its fitted value, then the forecast days with ``measure`` NULL. Days with
    a NULL day or value are left out of the fit; without any other there are
    no rows.
    """
    observed = daily.filter(F.col(day).isNotNull() & F.col(measure).isNotNull()).select(day, measure)
    if observed.isEmpty():
        return observed.select(day, measure, F.lit(None).cast("double").alias(name), F.lit(False).alias("is_forecast"))
    origin = observed.agg(F.min(day)).scalar()
    assembler = VectorAssembler(
        inputCols=["_t", *[f"_w{k}" for k in _WEEKDAYS]], outputCol="_features"
    )
    train = assembler.transform(
        observed.select("*", *_features(F.col(day), origin), F.col(measure).cast("double").alias("_y"))
    )
    model = LinearRegression(featuresCol="_features", labelCol="_y", predictionCol="_p").fit(train)

    last = observed.agg(F.max(day).alias("_last"))
    future = last.select(
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias(day)
    ).select(day, F.lit(None).cast(daily.schema[measure].dataType).alias(measure))
    future = assembler.transform(future.select("*", *_features(F.col(day), origin)))

    def predicted(df: DataFrame, is_forecast: bool) -> DataFrame:
        return model.transform(df).select(
            day, measure, F.col("_p").alias(name), F.lit(is_forecast).alias("is_forecast")
        )

    return predicted(train, False).unionByName(predicted(future, True))
