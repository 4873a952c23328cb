"""Reports on a handful of records, with results worked out by hand."""

import datetime as dt

import pytest

from adlytics.columns import AD_SCHEMA
from adlytics.plans import delivery

FIRST, SECOND, FOURTH = dt.date(2025, 4, 1), dt.date(2025, 4, 2), dt.date(2025, 4, 4)


def _record(time, site, ad_type, advertiser, order, unit, impressions, revenue, viewable, measurable):
    return (time, site, ad_type, 1, 1, advertiser, order, 1, 1, 1, 1, unit, impressions, revenue, viewable, measurable, 50)


def _at(day, hour=0):
    return dt.datetime(day.year, day.month, day.day, hour)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """Records made up for this test: two are repeated, one of them also at another hour."""
    morning = _record(_at(FIRST, 8), 1, 1, 10, 100, 7, 100, 2.0, 40, 80)
    overseen = _record(_at(SECOND), 1, 2, 11, 100, 7, 50, 6.0, 60, 50)
    rows = [
        morning,
        morning,
        (_at(FIRST, 20), *morning[1:]),
        overseen,
        overseen,
        _record(_at(FOURTH), 2, 1, 10, 101, 7, 0, 1.0, 0, 0),
        _record(None, 2, 1, None, 100, 8, 30, -1.0, 10, 40),
    ]
    folder = str(tmp_path_factory.mktemp("records"))
    spark.createDataFrame(rows, AD_SCHEMA).write.parquet(f"{folder}/ad_delivery.parquet")
    return folder


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_rollup_adds_up_level_by_level(spark, tables_dir):
    assert _rows(delivery.impressions_rollup_site_ad_type(spark, tables_dir)) == {
        ("site_ad_type", 1, 1, 100),
        ("site_ad_type", 1, 2, 50),
        ("site_ad_type", 2, 1, 30),
        ("site", 1, None, 150),
        ("site", 2, None, 30),
        ("all", None, None, 180),
    }


def test_breakdown_shares_every_dimension(spark, tables_dir):
    got = delivery.breakdown_by_every_dimension(spark, tables_dir)
    assert _rows(got.filter("dimension in ('site_id', 'advertiser_id', 'geo_id')")) == {
        ("site_id", 1, 2, 150, 8.0, 4.0, 100.0),
        ("site_id", 2, 2, 30, 0.0, 0.0, 0.0),
        ("advertiser_id", 10, 2, 100, 3.0, 1.5, 37.5),
        ("advertiser_id", 11, 1, 50, 6.0, 6.0, 75.0),
        ("advertiser_id", None, 1, 30, -1.0, -1.0, -12.5),
        ("geo_id", 1, 4, 180, 8.0, 2.0, 100.0),
    }


def test_top_advertisers_leave_out_the_unknown_one(spark, tables_dir):
    assert _rows(delivery.top_advertisers_by_revenue(spark, tables_dir)) == {(1, 11, 6.0), (2, 10, 3.0)}


def test_day_over_day_compares_with_the_previous_day_that_has_records(spark, tables_dir):
    got = delivery.impressions_day_over_day(spark, tables_dir)
    columns = ("date", "daily_impressions", "previous_date", "previous_impressions", "change", "change_pct")
    assert _rows(got.select(*columns)) == {
        (FIRST, 100, None, None, None, None),
        (SECOND, 50, FIRST, 100, -50, -50.0),
        (FOURTH, 0, SECOND, 50, -50, -100.0),
    }


def test_quality_checks_count_raw_rows(spark, tables_dir):
    assert _rows(delivery.record_quality_checks(spark, tables_dir)) == {
        ("null_date", 1),
        ("negative_revenue", 1),
        ("revenue_without_impressions", 1),
        ("viewable_over_measurable", 2),
        ("measurable_over_total", 1),
        ("exact_duplicate", 2),
    }


def test_conflicts_ignore_unknown_parents(spark, tables_dir):
    assert _rows(delivery.id_hierarchy_conflicts(spark, tables_dir)) == {
        ("order_id", 100, "advertiser_id", 2),
        ("ad_unit_id", 7, "site_id", 2),
    }
