"""The whole job in one call: from plain CSV files to every report, sorted.

`run` reads the files, profiles and cleans the records, and writes previews,
statistics, chart series and one table per report, each sorted by its keys.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.columns import DATE, IMPRESSIONS, REVENUE
from adlytics.operators import profiling, timeseries
from adlytics.plans import delivery, pipeline
from adlytics.sources import read_csv
from adlytics.storage import write_tables

#: What each grouped report reads.
INPUTS = {
    "impressions_by_site_ad_type": ("site_id", "ad_type_id", IMPRESSIONS),
    "avg_revenue_by_advertiser": ("advertiser_id", REVENUE),
    "revenue_share_by_channel": ("monetization_channel_id", REVENUE),
}
#: Keys, label, amount and second amount of each report.
REPORTS = {
    "impressions_by_site_ad_type": (["site_id", "ad_type_id"], "ad_type_id", "total_impressions", None),
    "avg_revenue_by_advertiser": (["advertiser_id"], None, "avg_revenue", None),
    "revenue_share_by_channel": (["monetization_channel_id"], None, "channel_revenue", "percentage_share"),
    "impressions_moving_avg": ([DATE], None, "daily_impressions", "moving_avg"),
    "daily_impressions_weekday": ([DATE], "day_of_week", "daily_impressions", None),
    "daily_revenue": ([DATE], None, "daily_revenue", None),
}


def reports_of(by_group: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every report, by name, over :func:`delivery.records_by_group` of the clean records."""
    trend = delivery.impressions_moving_avg_of(by_group["day"])
    return {
        "impressions_by_site_ad_type": delivery.impressions_by_site_ad_type_of(by_group["site_ad_type"]),
        "avg_revenue_by_advertiser": delivery.avg_revenue_by_advertiser_of(by_group["advertiser"]),
        "revenue_share_by_channel": delivery.revenue_share_by_channel_of(by_group["channel"]),
        "impressions_moving_avg": trend,
        "daily_impressions_weekday": timeseries.with_weekday(trend.select(DATE, "daily_impressions")),
        "daily_revenue": delivery.daily_revenue_of(by_group["day"]),
    }


def run(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    schema: T.StructType | None = None,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Report on the CSV files at `csv_path`, writing everything under `out_dir`.

    Column types are inferred unless `schema` declares them. Returns all
    reports as one table: `report`, `position` in the report's order of keys
    (NULL first), `key_1`, `key_2`, `amount` and `second_amount`.
    """
    pipeline.report_records(read_csv(spark, csv_path, schema, timestamp_format), out_dir)
    clean = spark.read.parquet(os.path.join(out_dir, "clean"))
    previews = [
        (profiling.preview(clean.select(*columns), 5), os.path.join(out_dir, "previews", name))
        for name, columns in INPUTS.items()
    ]
    reports = reports_of(pipeline.read_by_group(spark, out_dir))
    paths = {name: os.path.join(out_dir, "reports", name) for name in REPORTS}
    tables = [(df.orderBy(*REPORTS[name][0]), paths[name]) for name, df in reports.items()]
    write_tables([*previews, *tables])

    result = None
    for name, (keys, label, amount, second) in REPORTS.items():
        rows = spark.read.parquet(paths[name]).select(
            F.lit(name).alias("report"),
            F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(*keys)).alias("position"),
            F.col(keys[0]).cast("string").alias("key_1"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("key_2"),
            F.col(amount).cast("double").alias("amount"),
            (F.col(second) if second else F.lit(None)).cast("double").alias("second_amount"),
        )
        result = rows if result is None else result.unionByName(rows)
    return result
