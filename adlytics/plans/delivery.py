"""Reports over the typed delivery records (table ``ad_delivery``).

Most reports work on *clean* records: the two constant columns dropped, the
time cut to its day, and each distinct row kept once (see
:func:`adlytics.operators.cleaning.clean`). Reports that need the clean table
compute it in their own plan; the whole reporting job in
:mod:`adlytics.plans.pipeline` writes it once and reuses it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.columns import (
    AD_COLUMNS,
    CLEAN_COLUMNS,
    DATE,
    ID_COLUMNS,
    IMPRESSIONS,
    MEASURABLE,
    REVENUE,
    VIEWABLE,
)
from adlytics.operators import aggregates, cleaning, forecast, profiling, sketches, timeseries
from adlytics.sources.tables import read_ad_delivery
from adlytics.storage import new_run_dir

# Clean delivery records in DuckDB: the day of each record, the 15 remaining
# columns, each distinct row once.
CLEAN_RECORDS_SQL = """
SELECT DISTINCT CAST(date AS DATE) AS date, site_id, ad_type_id, geo_id,
       device_category_id, advertiser_id, order_id, line_item_type_id, os_id,
       monetization_channel_id, ad_unit_id, total_impressions, total_revenue,
       viewable_impressions, measurable_impressions
FROM ad_delivery
"""

_WITH_CLEAN = f"WITH clean AS ({CLEAN_RECORDS_SQL})\n"


def delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ad_delivery(spark, tables_dir)


def clean_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean delivery records as a lazy plan."""
    return cleaning.clean(delivery(spark, tables_dir))


# ---------------------------------------------------------------- cleaning

DROP_COLUMNS_SQL = """
SELECT date, site_id, ad_type_id, geo_id, device_category_id, advertiser_id,
       order_id, line_item_type_id, os_id, monetization_channel_id, ad_unit_id,
       total_impressions, total_revenue, viewable_impressions, measurable_impressions
FROM ad_delivery
"""


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery records without the two constant columns; every row kept."""
    return cleaning.drop_columns(delivery(spark, tables_dir))


NORMALIZE_DATE_SQL = """
SELECT CAST(date AS DATE) AS date, site_id, ad_type_id, geo_id, device_category_id,
       advertiser_id, order_id, line_item_type_id, os_id, integration_type_id,
       monetization_channel_id, ad_unit_id, total_impressions, total_revenue,
       viewable_impressions, measurable_impressions, revenue_share_percent
FROM ad_delivery
"""


def normalize_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery records with each timestamp replaced by its calendar day."""
    return cleaning.normalize_date(delivery(spark, tables_dir))


DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM ad_delivery"


def dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct delivery record once, over all 17 columns as stored."""
    return cleaning.dedupe(delivery(spark, tables_dir))


CLEAN_AD_RECORDS_SQL = CLEAN_RECORDS_SQL


def write_clean_ad_records(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the clean records and their summary statistics under ``out_dir``;
    returns the clean table's path."""
    path = os.path.join(out_dir, "clean")
    clean_delivery(spark, tables_dir).write.mode("overwrite").parquet(path)
    clean = spark.read.parquet(path)
    summary = profiling.summary_stats(clean, [c for c in CLEAN_COLUMNS if c != DATE])
    summary.write.mode("overwrite").parquet(os.path.join(out_dir, "summary_clean"))
    return path


def clean_ad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean delivery records, written as a table (with their summary
    statistics) and read back."""
    out_dir = new_run_dir(spark, "clean_ad_records")
    return spark.read.parquet(write_clean_ad_records(spark, tables_dir, out_dir))


# --------------------------------------------------------------- profiling

def _summary_sql(source: str, columns) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) AS non_null_count, "
        f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
        f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM {source}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


SUMMARY_RAW_SQL = _summary_sql("ad_delivery", AD_COLUMNS[1:])
SUMMARY_CLEAN_SQL = _WITH_CLEAN + _summary_sql("clean", CLEAN_COLUMNS[1:])


def summary_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each numeric raw column."""
    df = delivery(spark, tables_dir)
    return profiling.summary_stats(df, [c for c in AD_COLUMNS if c != DATE])


def summary_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics over the clean records."""
    df = clean_delivery(spark, tables_dir)
    return profiling.summary_stats(df, [c for c in CLEAN_COLUMNS if c != DATE])


DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM (SELECT DISTINCT {c} FROM ad_delivery)) "
    f"AS distinct_count"
    for c in AD_COLUMNS
)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct count of every raw column, NULL counted as a value."""
    return profiling.distinct_counts(delivery(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct count of every raw column in one pass."""
    return profiling.approx_distinct_counts(delivery(spark, tables_dir))


CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name FROM (SELECT DISTINCT {c} FROM ad_delivery) HAVING count(*) = 1"
    for c in AD_COLUMNS
)


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw columns that hold one value throughout (or are NULL throughout)."""
    return profiling.constant_columns(delivery(spark, tables_dir))


PREVIEW_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in AD_COLUMNS)
    + ") AS INTEGER) AS position, * FROM ad_delivery ORDER BY position LIMIT 15"
)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 15 raw records in ascending order of all columns."""
    return profiling.preview(delivery(spark, tables_dir), 15)


PREVIEW_COLUMNS_SQL = _WITH_CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY site_id ASC NULLS FIRST, ad_type_id ASC NULLS FIRST,
                                        total_impressions ASC NULLS FIRST) AS INTEGER) AS position,
       site_id, ad_type_id, total_impressions
FROM clean ORDER BY position LIMIT 5
"""


def preview_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 5 clean rows of the impressions report's input columns, in
    ascending order of those columns."""
    inputs = clean_delivery(spark, tables_dir).select("site_id", "ad_type_id", IMPRESSIONS)
    return profiling.preview(inputs, 5)


RECORD_QUALITY_CHECKS_SQL = """
SELECT 'null_date' AS rule, count(*) FILTER (WHERE date IS NULL) AS violations FROM ad_delivery
UNION ALL SELECT 'negative_revenue', count(*) FILTER (WHERE total_revenue < 0) FROM ad_delivery
UNION ALL SELECT 'revenue_without_impressions',
       count(*) FILTER (WHERE total_revenue > 0 AND total_impressions = 0) FROM ad_delivery
UNION ALL SELECT 'viewable_over_measurable',
       count(*) FILTER (WHERE viewable_impressions > measurable_impressions) FROM ad_delivery
UNION ALL SELECT 'measurable_over_total',
       count(*) FILTER (WHERE measurable_impressions > total_impressions) FROM ad_delivery
UNION ALL SELECT 'exact_duplicate',
       (SELECT count(*) FROM ad_delivery) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_delivery))
"""


def record_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records breaking each consistency rule, one row per rule."""
    return profiling.quality_checks(delivery(spark, tables_dir))


# ---------------------------------------------------------- grouped reports

IMPRESSIONS_BY_SITE_AD_TYPE_SQL = _WITH_CLEAN + """
SELECT site_id, ad_type_id, CAST(sum(total_impressions) AS BIGINT) AS total_impressions
FROM clean GROUP BY site_id, ad_type_id
"""


def impressions_by_site_ad_type_of(clean: DataFrame) -> DataFrame:
    return aggregates.total_by(clean, ["site_id", "ad_type_id"], IMPRESSIONS, "total_impressions")


def impressions_by_site_ad_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean impressions per site and ad type."""
    return impressions_by_site_ad_type_of(clean_delivery(spark, tables_dir))


AVG_REVENUE_BY_ADVERTISER_SQL = _WITH_CLEAN + """
SELECT advertiser_id, avg(total_revenue) AS avg_revenue FROM clean GROUP BY advertiser_id
"""


def avg_revenue_by_advertiser_of(clean: DataFrame) -> DataFrame:
    return aggregates.mean_by(clean, ["advertiser_id"], REVENUE, "avg_revenue")


def avg_revenue_by_advertiser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean revenue per clean record for each advertiser."""
    return avg_revenue_by_advertiser_of(clean_delivery(spark, tables_dir))


REVENUE_BY_CHANNEL_SQL = _WITH_CLEAN + """
SELECT monetization_channel_id, sum(total_revenue) AS channel_revenue
FROM clean GROUP BY monetization_channel_id
"""


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean revenue per monetization channel."""
    clean = clean_delivery(spark, tables_dir)
    return aggregates.total_by(clean, ["monetization_channel_id"], REVENUE, "channel_revenue")


TOTAL_REVENUE_SQL = _WITH_CLEAN + "SELECT sum(total_revenue) AS total_revenue FROM clean"


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total clean revenue, one row."""
    return clean_delivery(spark, tables_dir).agg(F.sum(REVENUE).alias("total_revenue"))


REVENUE_SHARE_BY_CHANNEL_SQL = _WITH_CLEAN + """
SELECT monetization_channel_id, sum(total_revenue) AS channel_revenue,
       round(sum(total_revenue) / NULLIF((SELECT sum(total_revenue) FROM clean), 0) * 100, 4)
         AS percentage_share
FROM clean GROUP BY monetization_channel_id
"""


def revenue_share_by_channel_of(clean: DataFrame) -> DataFrame:
    return aggregates.share_of_total(
        clean, ["monetization_channel_id"], REVENUE, "channel_revenue", "percentage_share"
    )


def revenue_share_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean revenue per channel and its percentage of all clean revenue."""
    return revenue_share_by_channel_of(clean_delivery(spark, tables_dir))


REVENUE_SHARE_BY_SITE_SQL = _WITH_CLEAN + """
SELECT site_id, sum(total_revenue) AS site_revenue,
       round(sum(total_revenue) / NULLIF((SELECT sum(total_revenue) FROM clean), 0) * 100, 4)
         AS percentage_share
FROM clean GROUP BY site_id
"""


def revenue_share_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean revenue per site and its percentage of all clean revenue."""
    return aggregates.share_of_total(
        clean_delivery(spark, tables_dir), ["site_id"], REVENUE, "site_revenue", "percentage_share"
    )


REVENUE_SHARE_BY_CHANNEL_DAILY_SQL = _WITH_CLEAN + """
SELECT date, monetization_channel_id, sum(total_revenue) AS channel_revenue,
       round(sum(total_revenue) / NULLIF(sum(sum(total_revenue)) OVER (PARTITION BY date), 0) * 100, 4)
         AS percentage_share
FROM clean GROUP BY date, monetization_channel_id
"""


def revenue_share_by_channel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's percentage of the day's clean revenue, per day."""
    daily = aggregates.total_by(
        clean_delivery(spark, tables_dir), [DATE, "monetization_channel_id"], REVENUE, "channel_revenue"
    )
    return aggregates.with_share_within(daily, [DATE], "channel_revenue", "percentage_share")


CHANNEL_REVENUE_TREND_SQL = _WITH_CLEAN + """
SELECT monetization_channel_id, date, sum(total_revenue) AS daily_revenue,
       avg(sum(total_revenue)) OVER (PARTITION BY monetization_channel_id ORDER BY date NULLS FIRST
                                     ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS moving_avg,
       round(sum(total_revenue) / NULLIF(sum(sum(total_revenue)) OVER (PARTITION BY date), 0) * 100, 4)
         AS percentage_share
FROM clean GROUP BY date, monetization_channel_id
"""


def channel_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's daily revenue with its 8-row moving average and its share of the day."""
    channel = "monetization_channel_id"
    daily = aggregates.total_by(clean_delivery(spark, tables_dir), [channel, DATE], REVENUE, "daily_revenue")
    shares = aggregates.with_share_within(daily, [DATE], "daily_revenue", "percentage_share")
    trend = timeseries.moving_average(shares, "daily_revenue", partition=[channel])
    return trend.select(channel, DATE, "daily_revenue", "moving_avg", "percentage_share")


GROUPED_REPORTS_SQL = _WITH_CLEAN + """
SELECT 'impressions_by_site_ad_type' AS report, site_id AS key_1, ad_type_id AS key_2,
       CAST(sum(total_impressions) AS DOUBLE) AS amount, CAST(NULL AS DOUBLE) AS share
FROM clean GROUP BY site_id, ad_type_id
UNION ALL
SELECT 'avg_revenue_by_advertiser', advertiser_id, NULL, avg(total_revenue), NULL
FROM clean GROUP BY advertiser_id
UNION ALL
SELECT 'revenue_share_by_channel', monetization_channel_id, NULL, sum(total_revenue),
       round(sum(total_revenue) / NULLIF((SELECT sum(total_revenue) FROM clean), 0) * 100, 4)
FROM clean GROUP BY monetization_channel_id
"""


#: The keys of the groups that the reports of the whole job add up.
GROUPS = {
    "site_ad_type": ("site_id", "ad_type_id"),
    "advertiser": ("advertiser_id",),
    "channel": ("monetization_channel_id",),
    "day": (DATE,),
}


def group_totals(clean: DataFrame) -> DataFrame:
    """Impressions, revenue and mean revenue of every group of ``GROUPS``, from
    one pass over ``clean``. ``group`` tells the kinds of groups apart."""
    keys = [k for group in GROUPS.values() for k in group]
    name = F.lit(None).cast("string")
    for group, own in GROUPS.items():
        left_out = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in own)
        name = F.when(F.col("_gid") == left_out, F.lit(group)).otherwise(name)
    totals = clean.groupingSets([list(own) for own in GROUPS.values()], *keys).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.sum(IMPRESSIONS).alias(IMPRESSIONS),
        F.sum(REVENUE).alias(REVENUE),
        F.avg(REVENUE).alias("mean_revenue"),
    )
    return totals.select(name.alias("group"), *keys, IMPRESSIONS, REVENUE, "mean_revenue")


def records_by_group(totals: DataFrame) -> dict[str, DataFrame]:
    """For each of ``GROUPS`` one record per group, from :func:`group_totals`.

    A report on these groups gives the same for them as for all clean records:
    the sum, or mean, of one value is that value.
    """
    revenue = {"advertiser": F.col("mean_revenue").alias(REVENUE)}
    return {
        group: totals.where(F.col("group") == group).select(*keys, IMPRESSIONS, revenue.get(group, F.col(REVENUE)))
        for group, keys in GROUPS.items()
    }


def grouped_reports_of(clean: DataFrame, by_group: dict[str, DataFrame] | None = None) -> DataFrame:
    """The three grouped reports stacked as ``(report, key_1, key_2, amount,
    share)``, from :func:`records_by_group` if given."""
    by_group = by_group or dict.fromkeys(GROUPS, clean)
    none_int = F.lit(None).cast("int")
    none_dbl = F.lit(None).cast("double")
    by_site = impressions_by_site_ad_type_of(by_group["site_ad_type"]).select(
        F.lit("impressions_by_site_ad_type").alias("report"),
        F.col("site_id").alias("key_1"),
        F.col("ad_type_id").alias("key_2"),
        F.col("total_impressions").cast("double").alias("amount"),
        none_dbl.alias("share"),
    )
    by_adv = avg_revenue_by_advertiser_of(by_group["advertiser"]).select(
        F.lit("avg_revenue_by_advertiser"),
        F.col("advertiser_id"),
        none_int,
        F.col("avg_revenue"),
        none_dbl,
    )
    by_channel = revenue_share_by_channel_of(by_group["channel"]).select(
        F.lit("revenue_share_by_channel"),
        F.col("monetization_channel_id"),
        none_int,
        F.col("channel_revenue"),
        F.col("percentage_share"),
    )
    return by_site.unionAll(by_adv).unionAll(by_channel)


def grouped_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions by site and ad type, mean revenue per advertiser and
    revenue share by channel, in one result over one clean plan."""
    return grouped_reports_of(clean_delivery(spark, tables_dir))


BREAKDOWN_BY_EVERY_DIMENSION_SQL = _WITH_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, {d} AS value, count(*) AS rows,
       CAST(sum(total_impressions) AS BIGINT) AS impressions, sum(total_revenue) AS revenue,
       avg(total_revenue) AS avg_revenue,
       round(sum(total_revenue) / NULLIF((SELECT sum(total_revenue) FROM clean), 0) * 100, 4)
         AS revenue_share
FROM clean GROUP BY {d}"""
    for d in ID_COLUMNS
)


def breakdown_by_every_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, impressions, revenue, mean revenue and revenue share for every
    value of every id column of the clean records."""
    return aggregates.breakdown(
        clean_delivery(spark, tables_dir), ID_COLUMNS, IMPRESSIONS, REVENUE
    )


IMPRESSIONS_ROLLUP_SITE_AD_TYPE_SQL = _WITH_CLEAN + """
SELECT 'site_ad_type' AS level, site_id, ad_type_id,
       CAST(sum(total_impressions) AS BIGINT) AS total_impressions
FROM clean GROUP BY site_id, ad_type_id
UNION ALL
SELECT 'site', site_id, NULL, CAST(sum(total_impressions) AS BIGINT) FROM clean GROUP BY site_id
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(total_impressions) AS BIGINT) FROM clean
"""


def impressions_rollup_site_ad_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions per site and ad type, per site, and in total."""
    return aggregates.rollup_totals(
        clean_delivery(spark, tables_dir),
        ["site_id", "ad_type_id"],
        IMPRESSIONS,
        "total_impressions",
        ["site_ad_type", "site", "all"],
    )


TOP_ADVERTISERS_BY_REVENUE_SQL = _WITH_CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, advertiser_id) AS INTEGER) AS rank,
       advertiser_id, revenue
FROM (SELECT advertiser_id, sum(total_revenue) AS revenue FROM clean
      WHERE advertiser_id IS NOT NULL GROUP BY advertiser_id)
WHERE revenue IS NOT NULL
ORDER BY rank LIMIT 10
"""


def top_advertisers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten advertisers with the highest clean revenue, ranked."""
    return aggregates.top_by(clean_delivery(spark, tables_dir), "advertiser_id", REVENUE, "revenue", 10)


VIEWABILITY_BY_SITE_SQL = _WITH_CLEAN + """
SELECT site_id, CAST(sum(total_impressions) AS BIGINT) AS impressions,
       CAST(sum(measurable_impressions) AS BIGINT) AS measurable,
       CAST(sum(viewable_impressions) AS BIGINT) AS viewable,
       CAST(sum(viewable_impressions) AS DOUBLE) / NULLIF(sum(measurable_impressions), 0)
         AS viewability_rate,
       CAST(sum(measurable_impressions) AS DOUBLE) / NULLIF(sum(total_impressions), 0)
         AS measurability_rate
FROM clean GROUP BY site_id
"""


def viewability_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: impressions, measurable and viewable impressions and the
    viewability and measurability rates."""
    sums = clean_delivery(spark, tables_dir).groupBy("site_id").agg(
        F.sum(IMPRESSIONS).alias("impressions"),
        F.sum(MEASURABLE).alias("measurable"),
        F.sum(VIEWABLE).alias("viewable"),
    )
    return sums.select(
        "*",
        aggregates.ratio("viewable", "measurable").alias("viewability_rate"),
        aggregates.ratio("measurable", "impressions").alias("measurability_rate"),
    )


ECPM_BY_ADVERTISER_SQL = _WITH_CLEAN + """
SELECT advertiser_id, CAST(sum(total_impressions) AS BIGINT) AS impressions,
       sum(total_revenue) AS revenue,
       sum(total_revenue) / NULLIF(sum(total_impressions), 0) * 1000 AS ecpm
FROM clean GROUP BY advertiser_id
"""


def ecpm_by_advertiser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per advertiser: impressions, revenue and revenue per thousand impressions."""
    sums = clean_delivery(spark, tables_dir).groupBy("advertiser_id").agg(
        F.sum(IMPRESSIONS).alias("impressions"), F.sum(REVENUE).alias("revenue")
    )
    return sums.withColumn("ecpm", aggregates.ratio("revenue", "impressions", 1000.0))


# ------------------------------------------------------------ time series

DAILY_IMPRESSIONS_SQL = _WITH_CLEAN + """
SELECT date, CAST(sum(total_impressions) AS BIGINT) AS daily_impressions FROM clean GROUP BY date
"""


def daily_impressions_of(clean: DataFrame) -> DataFrame:
    return timeseries.daily_totals(clean, {"daily_impressions": IMPRESSIONS})


def daily_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean impressions per calendar day."""
    return daily_impressions_of(clean_delivery(spark, tables_dir))


DAILY_REVENUE_SQL = _WITH_CLEAN + """
SELECT date, sum(total_revenue) AS daily_revenue FROM clean GROUP BY date
"""


def daily_revenue_of(clean: DataFrame) -> DataFrame:
    return timeseries.daily_totals(clean, {"daily_revenue": REVENUE})


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean revenue per calendar day."""
    return daily_revenue_of(clean_delivery(spark, tables_dir))


IMPRESSIONS_MOVING_AVG_SQL = _WITH_CLEAN + """
SELECT date, daily_impressions,
       avg(daily_impressions) OVER (ORDER BY date ASC NULLS FIRST
                                    ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT date, CAST(sum(total_impressions) AS BIGINT) AS daily_impressions
      FROM clean GROUP BY date)
"""


def impressions_moving_avg_of(clean: DataFrame) -> DataFrame:
    return timeseries.moving_average(daily_impressions_of(clean), "daily_impressions")


def impressions_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions with the mean of each day row and the 7 rows before it."""
    return impressions_moving_avg_of(clean_delivery(spark, tables_dir))


DAILY_REVENUE_MOVING_AVG_SQL = _WITH_CLEAN + """
SELECT date, daily_revenue,
       avg(daily_revenue) OVER (ORDER BY date ASC NULLS FIRST
                                ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT date, sum(total_revenue) AS daily_revenue FROM clean GROUP BY date)
"""


def daily_revenue_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue with the same 8-row trailing mean."""
    daily = daily_revenue_of(clean_delivery(spark, tables_dir))
    return timeseries.moving_average(daily, "daily_revenue")


CALENDAR_WEEK_MOVING_AVG_SQL = _WITH_CLEAN + """
SELECT date, daily_impressions,
       avg(daily_impressions) OVER (ORDER BY date
                                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
         AS week_avg
FROM (SELECT date, CAST(sum(total_impressions) AS BIGINT) AS daily_impressions
      FROM clean WHERE date IS NOT NULL GROUP BY date)
"""


def calendar_week_moving_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions with the mean over the 7 calendar days ending each day."""
    daily = daily_impressions_of(clean_delivery(spark, tables_dir).filter(F.col(DATE).isNotNull()))
    return timeseries.calendar_moving_average(daily, "daily_impressions", "week_avg")


IMPRESSIONS_DAY_OVER_DAY_SQL = _WITH_CLEAN + """
SELECT date, daily_impressions, previous_date, previous_impressions,
       daily_impressions - previous_impressions AS change,
       CAST(daily_impressions - previous_impressions AS DOUBLE)
         / NULLIF(previous_impressions, 0) * 100 AS change_pct
FROM (SELECT date, daily_impressions,
             lag(date) OVER (ORDER BY date) AS previous_date,
             lag(daily_impressions) OVER (ORDER BY date) AS previous_impressions
      FROM (SELECT date, CAST(sum(total_impressions) AS BIGINT) AS daily_impressions
            FROM clean WHERE date IS NOT NULL GROUP BY date))
"""


def impressions_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in daily impressions from the previous day with records."""
    daily = daily_impressions_of(clean_delivery(spark, tables_dir).filter(F.col(DATE).isNotNull()))
    return timeseries.change_from_previous(daily, "daily_impressions")


DAILY_IMPRESSIONS_WEEKDAY_SQL = _WITH_CLEAN + """
SELECT date, strftime(date, '%A') AS day_of_week,
       CAST(sum(total_impressions) AS BIGINT) AS daily_impressions
FROM clean GROUP BY date
"""


def daily_impressions_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions labelled with the English weekday name."""
    daily = timeseries.with_weekday(daily_impressions(spark, tables_dir))
    return daily.select(DATE, "day_of_week", "daily_impressions")


def time_series_report_of(clean: DataFrame) -> DataFrame:
    daily = timeseries.daily_totals(
        clean, {"daily_impressions": IMPRESSIONS, "daily_revenue": REVENUE}
    )
    daily = timeseries.moving_average(timeseries.with_weekday(daily), "daily_impressions")
    return daily.select(DATE, "day_of_week", "daily_impressions", "daily_revenue", "moving_avg")


TIME_SERIES_REPORT_SQL = _WITH_CLEAN + """
SELECT date, strftime(date, '%A') AS day_of_week, daily_impressions, daily_revenue,
       avg(daily_impressions) OVER (ORDER BY date ASC NULLS FIRST
                                    ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT date, CAST(sum(total_impressions) AS BIGINT) AS daily_impressions,
             sum(total_revenue) AS daily_revenue
      FROM clean GROUP BY date)
"""


def time_series_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily table: impressions, revenue, weekday and 8-row moving mean,
    from one aggregation of the clean records."""
    return time_series_report_of(clean_delivery(spark, tables_dir))


WEEKDAY_PROFILE_SQL = _WITH_CLEAN + """
SELECT strftime(date, '%A') AS day_of_week, count(*) AS days,
       avg(daily_impressions) AS avg_daily_impressions, avg(daily_revenue) AS avg_daily_revenue
FROM (SELECT date, sum(total_impressions) AS daily_impressions, sum(total_revenue) AS daily_revenue
      FROM clean WHERE date IS NOT NULL GROUP BY date)
GROUP BY 1
"""


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily impressions and revenue for each weekday."""
    daily = timeseries.daily_totals(
        clean_delivery(spark, tables_dir).filter(F.col(DATE).isNotNull()),
        {"daily_impressions": IMPRESSIONS, "daily_revenue": REVENUE},
    )
    return timeseries.weekday_profile(
        timeseries.with_weekday(daily),
        {"avg_daily_impressions": "daily_impressions", "avg_daily_revenue": "daily_revenue"},
    )


MOVING_AVG_BY_SITE_SQL = _WITH_CLEAN + """
SELECT site_id, date, daily_impressions,
       avg(daily_impressions) OVER (PARTITION BY site_id ORDER BY date ASC NULLS FIRST
                                    ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS moving_avg
FROM (SELECT site_id, date, CAST(sum(total_impressions) AS BIGINT) AS daily_impressions
      FROM clean GROUP BY site_id, date)
"""


def moving_avg_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site: daily impressions and the 8-row trailing mean within the site."""
    daily = timeseries.daily_totals(
        clean_delivery(spark, tables_dir), {"daily_impressions": IMPRESSIONS}, keys=["site_id"]
    )
    return timeseries.moving_average(daily, "daily_impressions", partition=["site_id"])


DAILY_IMPRESSIONS_BY_SITE_AD_TYPE_SQL = _WITH_CLEAN + """
SELECT date, site_id, ad_type_id, CAST(sum(total_impressions) AS BIGINT) AS daily_impressions,
       sum(total_revenue) AS daily_revenue
FROM clean GROUP BY date, site_id, ad_type_id
"""


def daily_impressions_by_site_ad_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions and revenue per site and ad type."""
    return timeseries.daily_totals(
        clean_delivery(spark, tables_dir),
        {"daily_impressions": IMPRESSIONS, "daily_revenue": REVENUE},
        keys=["site_id", "ad_type_id"],
    ).select(DATE, "site_id", "ad_type_id", "daily_impressions", "daily_revenue")


DEDUP_IMPACT_BY_DAY_SQL = _WITH_CLEAN + """
SELECT r.date, r.raw_rows, c.clean_rows, r.raw_impressions, c.clean_impressions,
       r.raw_revenue, c.clean_revenue
FROM (SELECT CAST(date AS DATE) AS date, count(*) AS raw_rows,
             CAST(sum(total_impressions) AS BIGINT) AS raw_impressions,
             sum(total_revenue) AS raw_revenue
      FROM ad_delivery GROUP BY 1) r
JOIN (SELECT date, count(*) AS clean_rows,
             CAST(sum(total_impressions) AS BIGINT) AS clean_impressions,
             sum(total_revenue) AS clean_revenue
      FROM clean GROUP BY date) c
  ON r.date IS NOT DISTINCT FROM c.date
"""


def dedup_impact_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: rows, impressions and revenue before and after cleaning.

    One shuffle: raw rows are grouped by their clean form with a copy count,
    so the raw figures are the clean figures weighted by copies.
    """
    raw = delivery(spark, tables_dir)
    cut = cleaning.drop_columns(cleaning.normalize_date(raw))
    groups = cut.groupBy(*cut.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    return groups.groupBy(DATE).agg(
        F.sum(copies).alias("raw_rows"),
        F.count(F.lit(1)).alias("clean_rows"),
        F.sum(F.col(IMPRESSIONS) * copies).alias("raw_impressions"),
        F.sum(IMPRESSIONS).alias("clean_impressions"),
        F.sum(F.col(REVENUE) * copies).alias("raw_revenue"),
        F.sum(REVENUE).alias("clean_revenue"),
    )


REPORT_RECONCILIATION_SQL = _WITH_CLEAN + """
SELECT s.t AS impressions_by_site_total, d.t AS impressions_by_day_total,
       c.t AS revenue_by_channel_total, r.t AS revenue_total,
       coalesce(s.t = d.t, s.t IS NULL AND d.t IS NULL) AS impressions_agree,
       coalesce(abs(c.t - r.t) <= 1e-9 * greatest(abs(c.t), abs(r.t)),
                c.t IS NULL AND r.t IS NULL) AS revenue_agree
FROM (SELECT CAST(sum(x) AS BIGINT) AS t FROM (SELECT sum(total_impressions) AS x FROM clean
      GROUP BY site_id, ad_type_id)) s,
     (SELECT CAST(sum(x) AS BIGINT) AS t FROM (SELECT sum(total_impressions) AS x FROM clean
      GROUP BY date)) d,
     (SELECT sum(x) AS t FROM (SELECT sum(total_revenue) AS x FROM clean
      GROUP BY monetization_channel_id)) c,
     (SELECT sum(total_revenue) AS t FROM clean) r
"""


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the grouped and daily reports agree on total impressions and
    revenue, with the four totals."""
    clean = clean_delivery(spark, tables_dir)
    by_site = impressions_by_site_ad_type_of(clean).agg(F.sum("total_impressions")).scalar()
    by_day = daily_impressions_of(clean).agg(F.sum("daily_impressions")).scalar()
    by_channel = (
        aggregates.total_by(clean, ["monetization_channel_id"], REVENUE, "r").agg(F.sum("r")).scalar()
    )
    total = clean.agg(F.sum(REVENUE)).scalar()
    one = clean.sparkSession.range(1)
    totals = one.select(
        by_site.alias("impressions_by_site_total"),
        by_day.alias("impressions_by_day_total"),
        by_channel.alias("revenue_by_channel_total"),
        total.alias("revenue_total"),
    )
    s, d = F.col("impressions_by_site_total"), F.col("impressions_by_day_total")
    c, r = F.col("revenue_by_channel_total"), F.col("revenue_total")
    return totals.select(
        "*",
        F.coalesce(s == d, s.isNull() & d.isNull()).alias("impressions_agree"),
        F.coalesce(
            F.abs(c - r) <= F.lit(1e-9) * F.greatest(F.abs(c), F.abs(r)), c.isNull() & r.isNull()
        ).alias("revenue_agree"),
    )


# ------------------------------------------------------------- sketches

def approx_revenue_quantiles_by_advertiser(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of clean record revenue
    per advertiser."""
    return sketches.approx_quantiles_by(
        clean_delivery(spark, tables_dir),
        ["advertiser_id"],
        REVENUE,
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def approx_distinct_geos_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and site: clean rows and an estimate of distinct geos."""
    return sketches.approx_distinct_by(
        clean_delivery(spark, tables_dir), [DATE, "site_id"], "geo_id", "approx_geos"
    )


# ------------------------------------------------------------- forecast

def daily_impressions_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions with a fitted trend-plus-weekday model and a forecast
    of the 7 days after the data ends."""
    # Written once, as the fit reads the series many times.
    path = os.path.join(new_run_dir(spark, "daily_impressions_forecast"), "daily")
    daily_impressions(spark, tables_dir).write.parquet(path)
    return forecast.forecast_daily(spark.read.parquet(path), "daily_impressions", 7)


# ----------------------------------------------------------- data checks

# Each child id should belong to exactly one parent: orders to advertisers,
# ad units to sites.
HIERARCHIES = (("order_id", "advertiser_id"), ("ad_unit_id", "site_id"))

ID_HIERARCHY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_column, {c} AS child_id, '{p}' AS parent_column, count(*) AS parents
FROM (SELECT DISTINCT {c}, {p} FROM ad_delivery WHERE {c} IS NOT NULL AND {p} IS NOT NULL)
GROUP BY {c} HAVING count(*) > 1"""
    for c, p in HIERARCHIES
)


def id_hierarchy_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders seen under more than one advertiser and ad units under more than
    one site, in the raw records (copies do not change the answer, so no
    cleaning pass is needed)."""
    raw = delivery(spark, tables_dir)
    parts = [
        aggregates.conflicting_parents(raw, c, p).select(
            F.lit(c).alias("child_column"),
            F.col(c).alias("child_id"),
            F.lit(p).alias("parent_column"),
            "parents",
        )
        for c, p in HIERARCHIES
    ]
    return parts[0].unionAll(parts[1])


IMPRESSIONS_BY_DEVICE_OS_SQL = _WITH_CLEAN + """
SELECT device_category_id, os_id, CAST(sum(total_impressions) AS BIGINT) AS impressions,
       sum(total_revenue) AS revenue,
       CAST(sum(viewable_impressions) AS DOUBLE) / NULLIF(sum(measurable_impressions), 0)
         AS viewability_rate
FROM clean GROUP BY device_category_id, os_id
"""


def impressions_by_device_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean impressions, revenue and viewability per device class and
    operating system."""
    sums = clean_delivery(spark, tables_dir).groupBy("device_category_id", "os_id").agg(
        F.sum(IMPRESSIONS).alias("impressions"),
        F.sum(REVENUE).alias("revenue"),
        F.sum(VIEWABLE).alias("_viewable"),
        F.sum(MEASURABLE).alias("_measurable"),
    )
    return sums.select(
        "device_category_id",
        "os_id",
        "impressions",
        "revenue",
        aggregates.ratio("_viewable", "_measurable").alias("viewability_rate"),
    )
