"""Explaining and completing jobs, against SQL, plain comparisons of all cases, and records held back."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlytics.columns import ID_COLUMNS
from adlytics.operators import competition, estimates, revenue_changes, site_days, suggestions
from adlytics.plans import delivery, insights
from tests.oracle import assert_same_rows, duck_rows

DAY = dt.date(2025, 3, 31)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["unusual_site_days", "revenue_change_drivers"])
def test_equals_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    sql = {"unusual_site_days": insights.UNUSUAL_SITE_DAYS_SQL, "revenue_change_drivers": insights.REVENUE_CHANGE_DRIVERS_SQL}
    assert_same_rows(getattr(insights, name)(spark, tables_dir), sql[name], tables_dir)


def test_every_dimension_explains_the_same_change(spark, sf001):
    sums = insights.revenue_change_drivers(spark, sf001).groupBy("dimension").agg({"revenue_change": "sum"}).collect()
    assert len(sums) == 4 and np.allclose([s[1] for s in sums], sums[0][1])


def test_silent_and_constant_sites(spark):
    rows = [(1, DAY + dt.timedelta(d), 10) for d in range(10) if d != 4] + [(2, DAY, 5), (None, DAY, 9), (3, None, 9)]
    series = site_days.full_series(spark.createDataFrame(rows, "site_id int, date date, total_impressions int"))
    assert series.count() == 18
    found = {(r.site_id, r.date.day, r.daily_impressions, r.typical_impressions, r.spread) for r in site_days.unusual_days(series).collect()}
    assert found == {(2, 31, 5, 0.0, 0.0)}


def cheapest_cuts(values, shortest):
    """The best of all ways to cut a series."""
    y = np.log1p(values)
    n, noise = len(y), (np.diff(y) ** 2).mean() / 2
    ways = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n), k):
            edges = [0, *cuts, n]
            if min(b - a for a, b in itertools.pairwise(edges)) >= shortest:
                cost = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges))
                ways.append((round(cost + 2 * np.log(n) * noise * k, 9), k, list(cuts)))
    return min(ways)[2] if n >= 2 * shortest else []


def test_level_shifts_are_the_cheapest_cuts(spark):
    random_ = np.random.default_rng(1)
    for n in (3, 9, 14, 17, 20):
        for _ in range(10):
            levels = np.repeat(random_.integers(1, 400, 4), 5)[:n]
            values = np.maximum(0, levels + random_.integers(-20, 20, n))
            assert site_days.cuts(values, 4) == cheapest_cuts(values, 4)
    assert site_days.cuts(np.full(30, 5)) == []
    rows = [(1, DAY + dt.timedelta(d), 1000 + d % 3 if d < 12 else 4000 + d % 5) for d in range(30)]
    series = spark.createDataFrame(rows, "site_id int, date date, daily_impressions long")
    assert [(r.date, round(r.level_before), round(r.level_after)) for r in site_days.level_shifts(series).collect()] == [
        (DAY + dt.timedelta(12), 1001, 4002)
    ]


def expected_causes(rows, columns):
    """The cause of each drop, from all combinations of one to three columns."""
    days = {r[0] for r in rows if r[0]}
    for day in sorted(days):
        earlier = day - dt.timedelta(7)
        both = [(r, (r[-1] or 0) * (1 if r[0] == earlier else -1)) for r in rows if r[0] in (day, earlier)]
        drop = sum(m for _, m in both)
        if earlier not in days or drop <= 0:
            continue
        sums = defaultdict(lambda: [0, 0])
        for row, money in both:
            for k in (1, 2, 3):
                for places in itertools.combinations(range(len(columns)), k):
                    held = sums[places, tuple((row[1 + p] is not None, row[1 + p] or 0) for p in places)]
                    held[0] += 1
                    held[1] += money
        able = [(n, -lost, len(key[0]), key) for key, (n, lost) in sums.items() if 5 * lost >= 4 * drop]
        n, less, _, (places, values) = min(able)
        yield day, drop, ", ".join(f"{columns[p]}={v if known else 'null'}" for p, (known, v) in zip(places, values)), n, -less


def test_drop_causes_equal_all_combinations(spark):
    draw, columns = random.Random(2), ID_COLUMNS[:5]
    rows = [
        (DAY + dt.timedelta(draw.randrange(16)), *[draw.choice([None, 1, 2, 3]) for _ in columns], draw.choice([None, -1, 0, 2, 4, 9]))
        for _ in range(300)
    ] + [(None, 1, 1, 1, 1, 1, 5)]
    schema = "date date, " + ", ".join(f"{c} int" for c in columns) + ", total_revenue double"
    docs = spark.createDataFrame([(*r[:-1], None if r[-1] is None else float(r[-1])) for r in rows], schema)
    found = sorted(tuple(r) for r in revenue_changes.drop_causes(docs, columns).collect())
    assert found == sorted(expected_causes(rows, columns)) and len(found) > 3


def test_drop_causes_read_the_records_once_for_all_columns(spark, sf001, tmp_path):
    clean = insights.written_clean(spark, sf001, str(tmp_path))
    causes = revenue_changes.drop_causes(clean)
    assert causes.collect()
    plan = causes._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # For the drops, the values that can matter, and the combinations.
    assert plan.count("FileScan parquet") <= 3


def test_drop_causes_of_fewer_than_three_columns(spark):
    week, columns = dt.timedelta(7), ["site_id", "order_id"]
    rows = [(DAY, None, 1, 6.0), (DAY, None, 2, 6.0), (DAY, 3, 1, 1.0), (DAY + week, 3, 1, None), (DAY + week, 3, 1, None)]
    docs = spark.createDataFrame(rows, "date date, site_id int, order_id int, total_revenue double")
    assert [tuple(r) for r in revenue_changes.drop_causes(docs, columns).collect()] == [(DAY + week, 13.0, "site_id=null", 2, 12.0)]
    assert revenue_changes.drop_causes(docs.limit(0), columns).collect() == []


def test_competition_equals_all_pairs(spark):
    draw = random.Random(3)
    rows = [(draw.randint(1, 3), draw.randint(1, 6), DAY + dt.timedelta(draw.randrange(90)), draw.choice([None, 0, 5, 8])) for _ in range(150)]
    rows += [(None, 1, DAY, 1), (1, None, DAY, 1), (1, 1, None, 1)]
    found = {tuple(r) for r in competition.order_competition(spark.createDataFrame(rows, "ad_unit_id int, order_id int, date date, total_impressions int")).collect()}
    known, periods = [r for r in rows if None not in r[:3]], []
    for unit, order in {r[:2] for r in known}:
        days = sorted({r[2] for r in known if r[:2] == (unit, order)})
        cuts = [0, *[i for i in range(1, len(days)) if (days[i] - days[i - 1]).days > 7], len(days)]
        periods += [(unit, order, days[a], days[b - 1]) for a, b in itertools.pairwise(cuts)]

    def shown(unit, order, first, last):
        return sum(r[3] or 0 for r in known if r[:2] == (unit, order) and first <= r[2] <= last)

    expected = set()
    for unit, order, first, last in periods:
        rivals = {p[1] for p in periods if p[0] == unit and p[1] != order and p[2] <= last and p[3] >= first}
        sums = {o: shown(unit, o, first, last) for o in rivals}
        top = min(sums, key=lambda o: (-sums[o], o), default=None)
        expected.add((unit, order, first, last, shown(unit, order, first, last), len(sums), sum(sums.values()), top))
    assert found == expected


def test_many_orders_of_a_unit_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(competition, "SHARE", 7)
    rows = [(1, order, DAY + dt.timedelta(d), order) for order in range(1, 41) for d in range(3)] + [(1, 50, DAY, None), (2, 1, DAY, -3)]
    docs = spark.createDataFrame(rows, "ad_unit_id int, order_id int, date date, total_impressions int")
    found = {(r.ad_unit_id, r.order_id): tuple(r)[-3:] for r in competition.order_competition(docs).collect()}
    every = 3 * sum(range(1, 41))
    expected = {(1, o): (40, every - 3 * o, 39 if o == 40 else 40) for o in range(1, 41)}
    assert found == expected | {(1, 50): (40, every // 3, 40), (2, 1): (0, 0, None)}


def test_geos_of_any_period_are_close(spark, sf001, tmp_path):
    def exact(first, last):
        sql = f"SELECT site_id, count(DISTINCT geo_id) FROM ({delivery.CLEAN_RECORDS_SQL}) WHERE date BETWEEN '{first}' AND '{last}' GROUP BY 1"
        return dict(duck_rows(sql, sf001)[1])

    def close(found, counts):
        assert found.keys() == counts.keys()
        assert all(abs(found[s] - n) <= (1 if n < 20 else 0.05 * n) for s, n in counts.items())

    periods = defaultdict(dict)
    for r in insights.distinct_geos_by_period(spark, sf001).collect():
        periods[r.period, r.first_date, r.last_date][r.site_id] = r.approx_geos
    assert {p[0] for p in periods} == {"week", "month", "all"}
    for (_, first, last), found in periods.items():
        close(found, exact(first, last))
    summaries = spark.read.parquet(insights.write_geo_summaries(spark, sf001, str(tmp_path)))
    first, last = dt.date(2025, 4, 3), dt.date(2025, 4, 15)
    close({r.site_id: r.approx_geos for r in insights.distinct_geos(summaries, first, last).collect()}, exact(first, last))


def test_revenue_estimates_are_useful(spark, data_root, sf001):
    clean = spark.read.parquet(delivery.write_clean_ad_records(spark, sf001, insights.new_run_dir(spark, "test")))
    error = estimates.estimate_error(clean).first()
    assert error.records > 1000 and error.mean_error <= error.mean_error_of_average / 2
    odd = insights.missing_revenue_estimate(spark, f"{data_root}/odd").collect()
    assert odd and all(np.isfinite(r.estimated_revenue) for r in odd)
    none = clean.limit(5).withColumn("total_revenue", F.lit(None).cast("double"))
    assert {r.estimate for r in estimates.estimate_amounts(none, none).collect()} == {None}


def test_records_are_not_dealt_by_id_to_find_prices(spark):
    records = spark.range(9).selectExpr("id", "id % 2 AS order_id", "1D AS _amount", "2D AS _volume")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = estimates.with_prices(records, records, ["order_id"], 0.5, True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_suggestions_rank_hidden_pairs_high(spark, sf001):
    pairs = suggestions.bought_pairs(delivery.clean_delivery(spark, sf001))
    quality = suggestions.ranking_quality(pairs).first()
    assert quality.pairs >= 100 and quality.share >= 0.6
    found = suggestions.suggest(pairs).collect()
    bought = {(r.advertiser_id, r.site_id) for r in pairs.collect()}
    every = set(itertools.product({b[0] for b in bought}, {b[1] for b in bought}))
    assert {(r.advertiser_id, r.site_id) for r in found} == every - bought and len(found) == len(every - bought)
    assert suggestions.suggest(pairs.limit(0)).collect() == []
