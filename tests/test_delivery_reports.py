"""Every delivery report equals its SQL statement run in DuckDB, on the
regular tables and on a copy with NULLs, repeated rows and repeated keys."""

import pytest

from adlytics.plans import delivery, series
from tests.oracle import assert_same_rows

REPORTS = {
    "drop_columns": (delivery.drop_columns, delivery.DROP_COLUMNS_SQL),
    "normalize_date": (delivery.normalize_date, delivery.NORMALIZE_DATE_SQL),
    "dedupe_rows": (delivery.dedupe_rows, delivery.DEDUPE_ROWS_SQL),
    "clean_records": (delivery.clean_delivery, delivery.CLEAN_RECORDS_SQL),
    "summary_raw": (delivery.summary_raw, delivery.SUMMARY_RAW_SQL),
    "summary_clean": (delivery.summary_clean, delivery.SUMMARY_CLEAN_SQL),
    "distinct_counts": (delivery.distinct_counts, delivery.DISTINCT_COUNTS_SQL),
    "constant_columns": (delivery.constant_columns, delivery.CONSTANT_COLUMNS_SQL),
    "preview_rows": (delivery.preview_rows, delivery.PREVIEW_ROWS_SQL),
    "preview_columns": (delivery.preview_columns, delivery.PREVIEW_COLUMNS_SQL),
    "record_quality_checks": (delivery.record_quality_checks, delivery.RECORD_QUALITY_CHECKS_SQL),
    "impressions_by_site_ad_type": (
        delivery.impressions_by_site_ad_type,
        delivery.IMPRESSIONS_BY_SITE_AD_TYPE_SQL,
    ),
    "avg_revenue_by_advertiser": (
        delivery.avg_revenue_by_advertiser,
        delivery.AVG_REVENUE_BY_ADVERTISER_SQL,
    ),
    "revenue_by_channel": (delivery.revenue_by_channel, delivery.REVENUE_BY_CHANNEL_SQL),
    "total_revenue": (delivery.total_revenue, delivery.TOTAL_REVENUE_SQL),
    "revenue_share_by_channel": (
        delivery.revenue_share_by_channel,
        delivery.REVENUE_SHARE_BY_CHANNEL_SQL,
    ),
    "revenue_share_by_site": (delivery.revenue_share_by_site, delivery.REVENUE_SHARE_BY_SITE_SQL),
    "revenue_share_by_channel_daily": (
        delivery.revenue_share_by_channel_daily,
        delivery.REVENUE_SHARE_BY_CHANNEL_DAILY_SQL,
    ),
    "grouped_reports": (delivery.grouped_reports, delivery.GROUPED_REPORTS_SQL),
    "breakdown_by_every_dimension": (
        delivery.breakdown_by_every_dimension,
        delivery.BREAKDOWN_BY_EVERY_DIMENSION_SQL,
    ),
    "impressions_rollup_site_ad_type": (
        delivery.impressions_rollup_site_ad_type,
        delivery.IMPRESSIONS_ROLLUP_SITE_AD_TYPE_SQL,
    ),
    "top_advertisers_by_revenue": (
        delivery.top_advertisers_by_revenue,
        delivery.TOP_ADVERTISERS_BY_REVENUE_SQL,
    ),
    "viewability_by_site": (delivery.viewability_by_site, delivery.VIEWABILITY_BY_SITE_SQL),
    "ecpm_by_advertiser": (delivery.ecpm_by_advertiser, delivery.ECPM_BY_ADVERTISER_SQL),
    "daily_impressions": (delivery.daily_impressions, delivery.DAILY_IMPRESSIONS_SQL),
    "daily_revenue": (delivery.daily_revenue, delivery.DAILY_REVENUE_SQL),
    "impressions_moving_avg": (delivery.impressions_moving_avg, delivery.IMPRESSIONS_MOVING_AVG_SQL),
    "daily_revenue_moving_avg": (
        delivery.daily_revenue_moving_avg,
        delivery.DAILY_REVENUE_MOVING_AVG_SQL,
    ),
    "calendar_week_moving_avg": (
        delivery.calendar_week_moving_avg,
        delivery.CALENDAR_WEEK_MOVING_AVG_SQL,
    ),
    "impressions_day_over_day": (
        delivery.impressions_day_over_day,
        delivery.IMPRESSIONS_DAY_OVER_DAY_SQL,
    ),
    "daily_impressions_weekday": (
        delivery.daily_impressions_weekday,
        delivery.DAILY_IMPRESSIONS_WEEKDAY_SQL,
    ),
    "time_series_report": (delivery.time_series_report, delivery.TIME_SERIES_REPORT_SQL),
    "weekday_profile": (delivery.weekday_profile, delivery.WEEKDAY_PROFILE_SQL),
    "moving_avg_by_site": (delivery.moving_avg_by_site, delivery.MOVING_AVG_BY_SITE_SQL),
    "daily_impressions_by_site_ad_type": (
        delivery.daily_impressions_by_site_ad_type,
        delivery.DAILY_IMPRESSIONS_BY_SITE_AD_TYPE_SQL,
    ),
    "dedup_impact_by_day": (delivery.dedup_impact_by_day, delivery.DEDUP_IMPACT_BY_DAY_SQL),
    "report_reconciliation": (delivery.report_reconciliation, delivery.REPORT_RECONCILIATION_SQL),
    "channel_revenue_trend": (delivery.channel_revenue_trend, delivery.CHANNEL_REVENUE_TREND_SQL),
    "id_hierarchy_conflicts": (delivery.id_hierarchy_conflicts, delivery.ID_HIERARCHY_CONFLICTS_SQL),
    "impressions_by_device_os": (delivery.impressions_by_device_os, delivery.IMPRESSIONS_BY_DEVICE_OS_SQL),
    "series_site_ad_type": (series.series_site_ad_type, series.SERIES_SITE_AD_TYPE_SQL),
    "series_advertiser_revenue": (series.series_advertiser_revenue, series.SERIES_ADVERTISER_REVENUE_SQL),
    "series_daily_impressions": (series.series_daily_impressions, series.SERIES_DAILY_IMPRESSIONS_SQL),
    "series_moving_avg": (series.series_moving_avg, series.SERIES_MOVING_AVG_SQL),
    "series_daily_revenue": (series.series_daily_revenue, series.SERIES_DAILY_REVENUE_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, folder):
    fn, sql = REPORTS[name]
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(fn(spark, tables_dir), sql, tables_dir)
