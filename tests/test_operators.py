"""Operators on small hand-built tables: cleaning cases, edge rows with
NULL keys, NULL measures, copies and date gaps, and a golden moving-average
series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.operators import aggregates, cleaning, profiling, timeseries


def test_cleaning_keeps_other_columns_and_ignores_absent_ones(spark):
    df = spark.createDataFrame([(7, 30, 4), (8, 30, 4)], "ad_unit_id int, revenue_share_percent int, geo_id int")
    dropped = cleaning.drop_columns(df)
    assert sorted(map(tuple, dropped.collect())) == [(7, 4), (8, 4)]
    assert cleaning.drop_columns(dropped).columns == ["ad_unit_id", "geo_id"]


def test_times_are_cut_to_the_wall_clock_day(spark):
    times = [dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 3, 1), None]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "date timestamp_ntz, row int")
    out = cleaning.normalize_date(df)
    assert isinstance(out.schema["date"].dataType, T.DateType)
    assert {r.row: r.date for r in out.collect()} == {0: dt.date(2024, 2, 29), 1: dt.date(2024, 3, 1), 2: None}


def test_rows_are_copies_only_if_nulls_match_too(spark):
    rows = [(1, None), (1, None), (1, 0.0), (None, None), (None, None), (2, 5.5)]
    df = spark.createDataFrame(rows, "site_id int, total_revenue double")
    assert sorted(map(str, map(tuple, cleaning.dedupe(df).collect()))) == ["(1, 0.0)", "(1, None)", "(2, 5.5)", "(None, None)"]


# Made-up delivery rows: row 2 copies row 1, row 3 differs only in time of
# day, row 4 only in a dropped column; then NULL keys, NULL measures and a
# gap in the dates.
EDGE = [
    ("2024-01-01 08:00:00", 1, 10, 8, 1, 100, 1.5, 1, 1),
    ("2024-01-01 08:00:00", 1, 10, 8, 1, 100, 1.5, 1, 1),
    ("2024-01-01 20:00:00", 1, 10, 8, 1, 100, 1.5, 1, 1),
    ("2024-01-01 08:00:00", 1, 10, 8, 1, 100, 1.5, 2, 1),
    ("2024-01-01 09:00:00", 1, 17, 16, 2, 50, 0.5, 1, 1),
    ("2024-01-02 09:00:00", 2, 10, 8, 1, 30, None, 1, 1),
    ("2024-01-02 10:00:00", 2, 10, 16, 2, 0, 0.0, 1, 1),
    ("2024-01-20 09:00:00", None, 10, 16, 2, 60, 2.5, 1, 1),
    ("2024-01-21 09:00:00", 3, 10, 139, 3, None, None, 1, 1),
]
EDGE_SCHEMA = (
    "date string, site_id int, ad_type_id int, advertiser_id int, monetization_channel_id int, "
    "total_impressions int, total_revenue double, integration_type_id int, revenue_share_percent int"
)


@pytest.fixture(scope="module")
def edge(spark):
    raw = spark.createDataFrame(EDGE, EDGE_SCHEMA).withColumn("date", F.col("date").cast("timestamp_ntz"))
    return raw, cleaning.clean(raw)


def test_edge_row_counts(edge):
    raw, clean = edge
    assert (raw.count(), cleaning.dedupe(raw).count(), clean.count()) == (9, 8, 6)


def test_edge_distinct_counts(edge):
    raw, _ = edge
    got = {r[0]: r[1] for r in profiling.distinct_counts(raw).collect()}
    assert [got[c] for c in raw.columns] == [7, 4, 2, 3, 3, 6, 5, 2, 1]
    assert {r[0] for r in profiling.constant_columns(raw).collect()} == {"revenue_share_percent"}


def test_edge_grouped_reports(edge):
    _, clean = edge
    by_site = aggregates.total_by(clean, ["site_id", "ad_type_id"], "total_impressions", "t")
    assert sorted(map(tuple, by_site.collect()), key=repr) == sorted(
        [(None, 10, 60), (1, 10, 100), (1, 17, 50), (2, 10, 30), (3, 10, None)], key=repr
    )
    means = {r[0]: r[1] for r in aggregates.mean_by(clean, ["advertiser_id"], "total_revenue", "m").collect()}
    assert means == {8: 1.5, 16: 1.0, 139: None}
    shares = {
        r[0]: (r[1], r[2])
        for r in aggregates.share_of_total(clean, ["monetization_channel_id"], "total_revenue", "r", "s").collect()
    }
    assert shares == {1: (1.5, 33.3333), 2: (3.0, 66.6667), 3: (None, None)}


def test_edge_time_series(edge):
    _, clean = edge
    daily = timeseries.daily_totals(clean, {"i": "total_impressions", "r": "total_revenue"})
    rows = timeseries.with_weekday(timeseries.moving_average(daily, "i")).orderBy("date").collect()
    assert [r["i"] for r in rows] == [150, 30, 60, None]
    assert [r["r"] for r in rows] == [2.0, 0.0, 2.5, None]
    assert [r["moving_avg"] for r in rows] == [150.0, 90.0, 80.0, 80.0]
    assert [r["day_of_week"] for r in rows] == ["Monday", "Tuesday", "Saturday", "Sunday"]
    week = timeseries.calendar_moving_average(daily, "i", "w").orderBy("date").collect()
    assert [r["w"] for r in week][-2:] == [60.0, 60.0]


def test_total_of_no_rows_is_one_null_row(spark):
    empty = spark.createDataFrame([], "total_revenue double")
    assert [tuple(r) for r in empty.agg(F.sum("total_revenue")).collect()] == [(None,)]


def test_zero_total_share_is_null(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.0)], "k int, v double")
    assert {r[2] for r in aggregates.share_of_total(df, ["k"], "v", "a", "s").collect()} == {None}


# Daily impressions and the 8-row moving average of the original job's charts.
GOLDEN = """2019-06-01,486048,486048.0
2019-06-02,636280,561164.0
2019-06-03,711324,611217.3333333334
2019-06-04,580200,603463.0
2019-06-05,526552,588080.8
2019-06-06,729492,611649.3333333334
2019-06-07,624910,613543.7142857143
2019-06-08,502180,599623.25
2019-06-09,683370,624288.5
2019-06-10,723576,635200.5
2019-06-11,568898,617397.25
2019-06-12,469960,603617.25
2019-06-13,832208,641824.25
2019-06-14,677118,635277.5
2019-06-15,497008,619289.75
2019-06-16,652588,638090.75
2019-06-17,808032,653673.5
2019-06-18,622342,641019.25
2019-06-19,547500,638344.5
2019-06-20,829504,683287.5
2019-06-21,734644,671092.0
2019-06-22,530056,652709.25
2019-06-23,699208,677984.25
2019-06-24,867824,704888.75
2019-06-25,603078,679269.5
2019-06-26,458530,658793.0
2019-06-27,729824,681583.5
2019-06-28,604478,653455.25
2019-06-29,485082,622260.0
2019-06-30,660368,638549.0"""


def test_golden_moving_average(spark):
    rows = [line.split(",") for line in GOLDEN.splitlines()]
    daily = spark.createDataFrame(
        [(dt.date.fromisoformat(d), int(v)) for d, v, _ in rows], "date date, daily_impressions bigint"
    )
    got = [r["moving_avg"] for r in timeseries.moving_average(daily, "daily_impressions").orderBy("date").collect()]
    for g, (_, _, want) in zip(got, rows):
        assert math.isclose(g, float(want), rel_tol=1e-12)


def test_results_do_not_depend_on_partitioning(edge):
    raw, clean = edge
    a = sorted(map(tuple, cleaning.clean(raw.repartition(1)).collect()), key=repr)
    b = sorted(map(tuple, cleaning.clean(raw.repartition(7)).collect()), key=repr)
    assert a == b == sorted(map(tuple, clean.collect()), key=repr)
    assert cleaning.clean(clean).count() == clean.count()  # cleaning twice changes nothing


def test_quality_checks_deal_rows_out_before_grouping_them(spark):
    columns = "date timestamp, site_id int, total_impressions int, total_revenue double, viewable_impressions int, measurable_impressions int"
    rows = [(None, 1, 5, zero, 1, 2) for zero in (0.0, -0.0, 0.0)] + [(None, None, 0, 1.0, 3, 2)]
    checks = profiling.quality_checks(spark.createDataFrame(rows, columns))
    assert {r.rule: r.violations for r in checks.collect()} == {
        "null_date": 4,
        "negative_revenue": 0,
        "revenue_without_impressions": 1,
        "viewable_over_measurable": 1,
        "measurable_over_total": 1,
        "exact_duplicate": 2,
    }
    planned = checks._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "Aggregate" not in planned.rsplit("Exchange", 1)[1]
