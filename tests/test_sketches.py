"""Approximate reports stay within their stated error of the exact answers."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adlytics.plans import delivery


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_counts(spark, tables_dir):
    exact = {r[0]: r[1] for r in delivery.distinct_counts(spark, tables_dir).collect()}
    approx = {r[0]: r[1] for r in delivery.approx_distinct_counts(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, (name, approx[name], n)
        if n == 1:
            assert approx[name] == 1


def test_approx_distinct_geos(spark, tables_dir):
    clean = delivery.clean_delivery(spark, tables_dir)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in clean.groupBy("date", "site_id")
        .agg(F.count(F.lit(1)), F.count_distinct("geo_id"))
        .collect()
    }
    got = {(r[0], r[1]): (r[2], r[3]) for r in delivery.approx_distinct_geos_by_site(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for key, (rows, geos) in exact.items():
        assert got[key][0] == rows
        est = got[key][1]
        assert abs(est - geos) <= (1 if geos < 20 else 0.05 * geos), (key, est, geos)


def test_approx_quantiles(spark, tables_dir):
    clean = delivery.clean_delivery(spark, tables_dir)
    values = defaultdict(list)
    for r in clean.select("advertiser_id", "total_revenue").collect():
        if r[1] is not None:
            values[r[0]].append(r[1])
    rows = delivery.approx_revenue_quantiles_by_advertiser(spark, tables_dir).collect()
    assert {r["advertiser_id"] for r in rows} == {r[0] for r in clean.select("advertiser_id").distinct().collect()}
    for r in rows:
        vals = sorted(values.get(r["advertiser_id"], []))
        assert r["values_count"] == len(vals)
        if not vals:
            assert r["p50"] is None and r["p90"] is None and r["p99"] is None
            continue
        n = len(vals)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            est = r[name]
            assert est in vals
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r["advertiser_id"], name)
