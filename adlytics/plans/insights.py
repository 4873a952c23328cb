"""Jobs that explain or complete the delivery records: unusual days, causes of
changes in revenue, missing amounts. All work on clean records."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.columns import CLEAN_COLUMNS, DATE, REVENUE
from adlytics.operators import competition, estimates, revenue_changes, site_days, sketches, suggestions
from adlytics.plans.delivery import CLEAN_RECORDS_SQL, clean_delivery
from adlytics.storage import new_run_dir


def written_clean(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The clean records written as a table, for jobs that read them more than once."""
    path = os.path.join(out_dir, "clean")
    clean_delivery(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_revenue_estimates(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the records without revenue with an estimate of it, and the error
    on records held back from learning; returns the estimates' path."""
    clean, path = written_clean(spark, tables_dir, out_dir), os.path.join(out_dir, "estimates")
    estimates.estimate_error(clean).write.mode("overwrite").parquet(os.path.join(out_dir, "estimate_error"))
    missing = clean.where(F.col(REVENUE).isNull()).select(*[c for c in CLEAN_COLUMNS if c != REVENUE])
    estimates.estimate_amounts(clean, missing, "estimated_revenue").write.mode("overwrite").parquet(path)
    return path


def missing_revenue_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean records that lack revenue, with an estimate of it."""
    return spark.read.parquet(write_revenue_estimates(spark, tables_dir, new_run_dir(spark, "revenue_estimates")))


_SITE_DAYS_SQL = f"""
WITH clean AS ({CLEAN_RECORDS_SQL}),
known AS (SELECT * FROM clean WHERE site_id IS NOT NULL AND date IS NOT NULL),
days AS (
  SELECT s.site_id, d.date, CAST(coalesce(sum(k.total_impressions), 0) AS BIGINT) AS daily_impressions
  FROM (SELECT DISTINCT site_id FROM known) s CROSS JOIN (SELECT DISTINCT date FROM known) d
  LEFT JOIN known k ON k.site_id = s.site_id AND k.date = d.date GROUP BY s.site_id, d.date
)"""

UNUSUAL_SITE_DAYS_SQL = _SITE_DAYS_SQL + """,
usual AS (SELECT site_id, CAST(median(daily_impressions) AS DOUBLE) AS typical_impressions FROM days GROUP BY site_id),
spreads AS (
  SELECT site_id, CAST(median(abs(daily_impressions - typical_impressions)) AS DOUBLE) AS spread
  FROM days JOIN usual USING (site_id) GROUP BY site_id
)
SELECT site_id, date, daily_impressions, typical_impressions, spread
FROM days JOIN usual USING (site_id) JOIN spreads USING (site_id)
WHERE abs(daily_impressions - typical_impressions) > 5 * spread
"""


def unusual_site_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a site's impressions were far from its usual level, silent days included."""
    return site_days.unusual_days(site_days.full_series(clean_delivery(spark, tables_dir)))


def site_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a site's daily impressions moved to a lastingly higher or lower level."""
    return site_days.level_shifts(site_days.full_series(clean_delivery(spark, tables_dir)))


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH clean AS ({CLEAN_RECORDS_SQL}),
recent AS (
  SELECT *, (SELECT max(date) FROM clean) - date < 7 AS is_current
  FROM clean WHERE (SELECT max(date) FROM clean) - date < 14
), sides AS (
  """ + " UNION ALL ".join(
    f"SELECT '{c}' AS dimension, {c} AS value, is_current, total_impressions AS i, total_revenue AS r FROM recent"
    for c in revenue_changes.DRIVERS
) + """
), sums AS (
  SELECT dimension, value,
         CAST(coalesce(sum(i) FILTER (WHERE NOT is_current), 0) AS BIGINT) AS previous_impressions,
         CAST(coalesce(sum(i) FILTER (WHERE is_current), 0) AS BIGINT) AS current_impressions,
         coalesce(sum(r) FILTER (WHERE NOT is_current), 0) AS previous_revenue,
         coalesce(sum(r) FILTER (WHERE is_current), 0) AS current_revenue
  FROM sides GROUP BY dimension, value
), effects AS (
  SELECT *, current_revenue - previous_revenue AS revenue_change,
         (current_impressions - previous_impressions) * previous_revenue / NULLIF(previous_impressions, 0) AS volume_effect
  FROM sums
)
SELECT *, revenue_change - volume_effect AS price_effect FROM effects
"""


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sites, ad types, advertisers and channels changed the last week's revenue, by volume or by price."""
    return revenue_changes.change_drivers(clean_delivery(spark, tables_dir))


def revenue_drop_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each date that earned less than the week before, the smallest combination of ids behind the drop."""
    return revenue_changes.drop_causes(written_clean(spark, tables_dir, new_run_dir(spark, "drop_causes")))


def ad_unit_order_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which orders compete for an ad unit at the same time, and how much of it goes to the others."""
    path = os.path.join(new_run_dir(spark, "order_competition"), "daily_orders")
    competition.daily_orders(clean_delivery(spark, tables_dir)).write.parquet(path)
    return competition.order_competition(spark.read.parquet(path))


def write_geo_summaries(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write each site's daily geos as sketches, a small table that answers any
    range of dates; returns its path."""
    path = os.path.join(out_dir, "daily_geos")
    sketches.daily_value_sketches(clean_delivery(spark, tables_dir), "site_id", "geo_id").write.mode("overwrite").parquet(path)
    return path


def distinct_geos(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct geos of each site from ``first`` to ``last``, from the daily summaries alone."""
    return sketches.distinct_values(summaries.where(F.col(DATE).between(first, last)), "site_id", name="approx_geos")


def distinct_geos_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct geos of each site per week, per month and over all dates."""
    daily = spark.read.parquet(write_geo_summaries(spark, tables_dir, new_run_dir(spark, "geo_summaries")))
    week, month = (F.trunc(DATE, unit) for unit in ("week", "month"))
    bounds = {
        "week": (week, F.date_add(week, 6)),
        "month": (month, F.last_day(DATE)),
        "all": (daily.agg(F.min(DATE)).scalar(), daily.agg(F.max(DATE)).scalar()),
    }
    periods = [F.struct(F.lit(p).alias("period"), a.alias("first_date"), b.alias("last_date")) for p, (a, b) in bounds.items()]
    held = daily.select("site_id", "sketch", F.inline(F.array(*periods)))
    return sketches.distinct_values(held, "site_id", "period", "first_date", "last_date", name="approx_geos")


def write_site_suggestions(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the suggestions, and how pairs held back from learning rank; returns the suggestions' path."""
    pairs_path, path = (os.path.join(out_dir, t) for t in ("bought_pairs", "suggestions"))
    suggestions.bought_pairs(clean_delivery(spark, tables_dir)).write.mode("overwrite").parquet(pairs_path)
    pairs = spark.read.parquet(pairs_path)
    suggestions.ranking_quality(pairs).write.mode("overwrite").parquet(os.path.join(out_dir, "ranking_quality"))
    suggestions.suggest(pairs).write.mode("overwrite").parquet(path)
    return path


def advertiser_site_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites that each advertiser doesn't buy yet, the likeliest first."""
    return spark.read.parquet(write_site_suggestions(spark, tables_dir, new_run_dir(spark, "site_suggestions")))
