"""Chart series: the data behind each chart as ``(position, x, y)`` rows.

``position`` numbers the points in ascending order of the report's typed
keys (so advertiser 8 comes before 16), NULL first. A series has one row per
group of a report, so numbering it in one ordered window handles at most as
many rows as the report has groups.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.functions.dates import day_text
from adlytics.functions.text import pair_label
from adlytics.plans import delivery
from adlytics.storage import new_run_dir, write_tables


@dataclass(frozen=True)
class Chart:
    """A chart's file name, title and drawing mode."""

    name: str
    title: str
    mode: str


# The five charts of the reporting job: output name, title and mode.
SITE_AD_TYPE = Chart("Impression_over_Site_and_Adtype", "Impression across Site and Adtype", "lines")
ADVERTISER_REVENUE = Chart("Revenue_over_Advertiser", "Total Revenue across Advertiser", "markers")
DAILY_IMPRESSIONS = Chart("impressions_time_series", "Daily Impressions Over Time", "lines")
MOVING_AVG = Chart(
    "7_Day_MovAvg_Impression", "7-day Moving Average of Daily Impressions Over Time", "lines"
)
DAILY_REVENUE = Chart("revenue_time_series", "Daily Revenue Over Time", "lines")

CHARTS: tuple[Chart, ...] = (SITE_AD_TYPE, ADVERTISER_REVENUE, DAILY_IMPRESSIONS, MOVING_AVG, DAILY_REVENUE)


# SQL statements of the five series over a view ``clean`` of clean records,
# for DuckDB: (position, x, y) per chart.
_SERIES_OVER_CLEAN = {
    SITE_AD_TYPE: """
SELECT CAST(row_number() OVER (ORDER BY site_id ASC NULLS FIRST, ad_type_id ASC NULLS FIRST) AS INTEGER)
         AS position,
       'Site: ' || coalesce(CAST(site_id AS VARCHAR), 'null') || ', AdType: '
         || coalesce(CAST(ad_type_id AS VARCHAR), 'null') AS x,
       CAST(sum(total_impressions) AS DOUBLE) AS y
FROM clean GROUP BY site_id, ad_type_id""",
    ADVERTISER_REVENUE: """
SELECT CAST(row_number() OVER (ORDER BY advertiser_id ASC NULLS FIRST) AS INTEGER) AS position,
       CAST(advertiser_id AS VARCHAR) AS x, avg(total_revenue) AS y
FROM clean GROUP BY advertiser_id""",
    DAILY_IMPRESSIONS: """
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST) AS INTEGER) AS position,
       strftime(date, '%Y-%m-%d') AS x, CAST(sum(total_impressions) AS DOUBLE) AS y
FROM clean GROUP BY date""",
    MOVING_AVG: """
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST) AS INTEGER) AS position,
       strftime(date, '%Y-%m-%d') AS x,
       avg(sum(total_impressions)) OVER (ORDER BY date ASC NULLS FIRST
                                         ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS y
FROM clean GROUP BY date""",
    DAILY_REVENUE: """
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST) AS INTEGER) AS position,
       strftime(date, '%Y-%m-%d') AS x, sum(total_revenue) AS y
FROM clean GROUP BY date""",
}


def series_sql(clean_sql: str, chart: Chart) -> str:
    """One chart's series in SQL, over the clean records given by ``clean_sql``."""
    return f"WITH clean AS ({clean_sql})\n{_SERIES_OVER_CLEAN[chart]}"


def charts_sql(clean_sql: str) -> str:
    """All five series with chart, title and mode, over ``clean_sql``."""
    parts = [
        f"SELECT '{c.name}' AS chart, '{c.title}' AS title, '{c.mode}' AS mode, position, x, y "
        f"FROM ({_SERIES_OVER_CLEAN[c]})"
        for c in CHARTS
    ]
    return f"WITH clean AS ({clean_sql})\n" + "\nUNION ALL\n".join(parts)


SERIES_SITE_AD_TYPE_SQL = series_sql(delivery.CLEAN_RECORDS_SQL, SITE_AD_TYPE)
SERIES_ADVERTISER_REVENUE_SQL = series_sql(delivery.CLEAN_RECORDS_SQL, ADVERTISER_REVENUE)
SERIES_DAILY_IMPRESSIONS_SQL = series_sql(delivery.CLEAN_RECORDS_SQL, DAILY_IMPRESSIONS)
SERIES_MOVING_AVG_SQL = series_sql(delivery.CLEAN_RECORDS_SQL, MOVING_AVG)
SERIES_DAILY_REVENUE_SQL = series_sql(delivery.CLEAN_RECORDS_SQL, DAILY_REVENUE)
SERIES_WRITE_ROUNDTRIP_SQL = charts_sql(delivery.CLEAN_RECORDS_SQL)


def to_series(df: DataFrame, order: Sequence[str], x: Column, y: Column) -> DataFrame:
    """Number the rows of ``df`` by ``order`` (ascending, NULL first) and keep
    ``x`` as text and ``y`` as a double."""
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.select(
        F.row_number().over(w).cast("int").alias("position"),
        x.cast("string").alias("x"),
        y.cast("double").alias("y"),
    )


def site_ad_type_series(by_site_ad_type: DataFrame) -> DataFrame:
    return to_series(
        by_site_ad_type,
        ["site_id", "ad_type_id"],
        pair_label(F.col("site_id"), F.col("ad_type_id")),
        F.col("total_impressions"),
    )


def advertiser_revenue_series(avg_by_advertiser: DataFrame) -> DataFrame:
    return to_series(
        avg_by_advertiser, ["advertiser_id"], F.col("advertiser_id"), F.col("avg_revenue")
    )


def daily_series(daily: DataFrame, measure: str) -> DataFrame:
    return to_series(daily, ["date"], day_text(F.col("date")), F.col(measure))


def all_series(clean: DataFrame, by_group: dict[str, DataFrame] | None = None) -> dict[Chart, DataFrame]:
    """The five chart series built from clean records, or from
    :func:`delivery.records_by_group` of them if given."""
    by_group = by_group or dict.fromkeys(delivery.GROUPS, clean)
    days = by_group["day"]
    return {
        SITE_AD_TYPE: site_ad_type_series(delivery.impressions_by_site_ad_type_of(by_group["site_ad_type"])),
        ADVERTISER_REVENUE: advertiser_revenue_series(delivery.avg_revenue_by_advertiser_of(by_group["advertiser"])),
        DAILY_IMPRESSIONS: daily_series(delivery.daily_impressions_of(days), "daily_impressions"),
        MOVING_AVG: daily_series(delivery.impressions_moving_avg_of(days), "moving_avg"),
        DAILY_REVENUE: daily_series(delivery.daily_revenue_of(days), "daily_revenue"),
    }


def series_site_ad_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions per site and ad type, labelled ``Site: S, AdType: A``."""
    return site_ad_type_series(delivery.impressions_by_site_ad_type(spark, tables_dir))


def series_advertiser_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue per advertiser, ordered by advertiser id."""
    return advertiser_revenue_series(delivery.avg_revenue_by_advertiser(spark, tables_dir))


def series_daily_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions, ordered by day."""
    return daily_series(delivery.daily_impressions(spark, tables_dir), "daily_impressions")


def series_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 8-row trailing mean of daily impressions, ordered by day."""
    return daily_series(delivery.impressions_moving_avg(spark, tables_dir), "moving_avg")


def series_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue, ordered by day."""
    return daily_series(delivery.daily_revenue(spark, tables_dir), "daily_revenue")


def with_chart(series: DataFrame, chart: Chart) -> DataFrame:
    return series.select(
        F.lit(chart.name).alias("chart"),
        F.lit(chart.title).alias("title"),
        F.lit(chart.mode).alias("mode"),
        "position",
        "x",
        "y",
    )


def write_series(series: DataFrame, chart: Chart, out_dir: str) -> str:
    """Write one chart's series with its title and mode to ``out_dir/<chart>``,
    replacing what an earlier write of the same chart left there."""
    path = os.path.join(out_dir, chart.name)
    with_chart(series, chart).write.mode("overwrite").parquet(path)
    return path


def read_series(spark: SparkSession, out_dir: str, charts: Sequence[Chart] = CHARTS) -> DataFrame:
    """Read written chart series back as ``(chart, title, mode, position, x, y)``."""
    frames = [spark.read.parquet(os.path.join(out_dir, c.name)) for c in charts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def series_outputs(
    clean: DataFrame, out_dir: str, by_group: dict[str, DataFrame] | None = None
) -> list[tuple[DataFrame, str]]:
    """The five chart series of :func:`all_series` with their titles and modes,
    each paired with its own output path under ``out_dir``."""
    return [
        (with_chart(s, chart), os.path.join(out_dir, chart.name))
        for chart, s in all_series(clean, by_group).items()
    ]


def write_all_series(clean: DataFrame, out_dir: str) -> None:
    """Write the five chart series, each to its own output, replacing earlier
    output of the same chart."""
    write_tables(series_outputs(clean, out_dir))


def series_write_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the five chart series of the delivery records and read them back.

    The clean records are written once and read back, so the five series
    share one cleaning pass; each series is written twice to show a rewrite
    replaces the earlier output.
    """
    run = new_run_dir(spark, "series")
    clean_path = os.path.join(run, "clean")
    delivery.clean_delivery(spark, tables_dir).write.mode("overwrite").parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    out_dir = os.path.join(run, "series")
    write_all_series(clean, out_dir)
    write_all_series(clean, out_dir)
    return read_series(spark, out_dir)
