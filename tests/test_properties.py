"""Properties on random small delivery tables with NULLs and copies."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adlytics.operators import aggregates, cleaning, timeseries

SCHEMA = (
    "date timestamp_ntz, site_id int, ad_type_id int, monetization_channel_id int, "
    "total_impressions int, total_revenue double, integration_type_id int, revenue_share_percent int"
)

row = st.tuples(
    st.one_of(st.none(), st.datetimes(dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 10, 23, 59, 59))),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from([2, 5]),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.integers(0, 1000)),
    st.one_of(st.none(), st.integers(-100, 10_000).map(lambda c: c / 100)),
    st.just(1),
    st.sampled_from([100, 90]),
)
tables = st.lists(row, min_size=1, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=20).map(lambda copies: rows + copies)
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_cleaning_properties(spark, rows):
    raw = spark.createDataFrame(rows, SCHEMA)
    clean = cleaning.clean(raw).cache()
    try:
        assert clean.count() <= raw.count()
        assert cleaning.clean(clean).count() == clean.count()

        by_site = aggregates.total_by(clean, ["site_id", "ad_type_id"], "total_impressions", "t")
        by_day = timeseries.daily_totals(clean, {"t": "total_impressions"})
        assert by_site.agg(F.sum("t")).first()[0] == by_day.agg(F.sum("t")).first()[0]

        shares = aggregates.share_of_total(clean, ["monetization_channel_id"], "total_revenue", "r", "s")
        got = [r for r in shares.collect()]
        total = sum(r["r"] for r in got if r["r"] is not None)
        # With clawbacks the total can be near zero and shares unbounded, so
        # the sum is checked where every channel earned a non-negative amount.
        if got and all(r["r"] is not None and r["r"] >= 0 for r in got) and total > 1e-9:
            assert abs(sum(r["s"] for r in got) - 100.0) <= 0.0001 * len(got) + 1e-9
    finally:
        clean.unpersist()
