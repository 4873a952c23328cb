"""Mended export lines and the drift of arriving records, against SQL and brute force."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from adlytics.columns import AD_COLUMNS, DECLARED_FIELDS
from adlytics.operators.drift import arrival_drift
from adlytics.plans import arrivals, exports
from adlytics.sources import recovery
from adlytics.sources.exports import parse_lines
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_lines_match_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(arrivals.recovered_export_lines(spark, tables_dir), arrivals.RECOVERED_EXPORT_LINES_SQL, tables_dir)


def test_outputs_split_the_rejected_lines(spark, sf001, tmp_path):
    recovered = arrivals.write_recovered_lines(spark, sf001, str(tmp_path))
    key = ("file_name", "line_no")
    rejected = spark.read.parquet(str(tmp_path / "export_quarantine"))
    before = exports.export_quarantine(spark, sf001)
    assert Counter(map(tuple, before.select(*key).collect())) == Counter(
        map(tuple, recovered.select(*key).union(rejected.select(*key)).collect())
    )
    assert set(map(tuple, rejected.collect())) <= set(map(tuple, before.collect()))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    plain = exports.clean_export_records(spark, sf001)
    added = exports.clean_export_records_of(recovered.drop("mended_columns"))
    assert clean.count() == clean.distinct().count() == plain.union(added).distinct().count()


# Field texts made up for the test, and what each becomes: a value, None, or "left out".
TEXTS = [
    ("site_id", " 12\t", 12),
    ("site_id", "12.0", 12),
    ("site_id", "-7.000 ", -7),
    ("site_id", "12.", "left out"),
    ("site_id", "12.5", "left out"),
    ("site_id", "99999999999.0", "left out"),
    ("site_id", "#n/a", None),
    ("site_id", "  ", None),
    ("site_id", "none", "left out"),
    ("total_revenue", "NaN", None),
    ("total_revenue", " 1.50", 1.5),
    ("total_revenue", "1.5 EUR", "left out"),
    ("date", "2024/3/5T7:08:09Z", dt.datetime(2024, 3, 5, 7, 8, 9)),
    ("date", "2024-03-05T17:08:09.012Z", dt.datetime(2024, 3, 5, 17, 8, 9, 12000)),
    ("date", "2024/13/05 07:08:09", "left out"),
    ("date", "2024-02-30T07:08:09", "left out"),
    ("date", "05.03.2024 07:08:09", "left out"),
]


def test_each_kind_of_fault(spark):
    plain = {n: "2024-01-01 00:00:00" if t == "timestamp" else "1" for n, t in DECLARED_FIELDS}
    lines = [",".join(AD_COLUMNS)] + [",".join((plain | {name: text}).values()) for name, text, _ in TEXTS]
    lines += [",".join((plain | {"site_id": "2.0", "os_id": "-"}).values()), "1,2"]
    rows = [("f", dt.datetime(2024, 1, 2), i, line) for i, line in enumerate(lines, start=1)]
    df = spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, line_no long, line string")
    got = {r["line_no"]: r for r in recovery.mend_lines(parse_lines(df)).collect()}
    for line_no, (name, text, value) in enumerate(TEXTS, start=2):
        row = got[line_no]
        if value == "left out":
            assert row["state"] == "rejected", text
        else:
            assert (row["state"], row[name], row["mended_columns"]) == ("recovered", value, name), text
    both, short = got[len(TEXTS) + 2], got[len(TEXTS) + 3]
    assert (both["site_id"], both["os_id"], both["mended_columns"]) == (2, None, "site_id,os_id")
    assert short["state"] == "rejected"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_matches_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(arrivals.arriving_data_drift(spark, tables_dir), arrivals.ARRIVING_DATA_DRIFT_SQL, tables_dir, abs_tol=1e-9)


def test_drift_matches_brute_force(spark):
    rng = random.Random(5)
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(d, 3600 * 5) for d in (0, 1, 4, 5, 13)]
    rows = [
        (day, rng.choice([None, 1, 2, 3 + i]), None if i == 2 or rng.random() < 0.2 else rng.randrange(6) * (i + 1) / 4)
        for i, day in enumerate(days)
        for _ in range(30)
    ]
    df = spark.createDataFrame(rows, "arrived_at timestamp_ntz, site int, revenue double")
    got = {(r["arrival_day"], r["column_name"]): r for r in arrival_drift(df, ["site"], ["revenue"]).collect()}
    assert len(got) == 2 * (len(days) - 1)
    for day in days[1:]:
        sides = [r for r in rows if r[0] == day], [r for r in rows if r[0] < day]
        sites = [Counter(r[1] for r in side) for side in sides]
        mix = sum(abs(sites[0][v] / len(sides[0]) - sites[1][v] / len(sides[1])) for v in set().union(*sites)) / 2
        assert got[day.date(), "site"]["shift"] == pytest.approx(mix)
        sizes = [[r[2] for r in side if r[2] is not None] for side in sides]
        row = got[day.date(), "revenue"]
        assert row["null_share"] == pytest.approx(1 - len(sizes[0]) / len(sides[0]))
        assert row["earlier_null_share"] == pytest.approx(1 - len(sizes[1]) / len(sides[1]))
        if not sizes[0]:
            assert row["shift"] is None
            continue
        spread = max(abs(sum(x <= v for x in sizes[0]) / len(sizes[0]) - sum(x <= v for x in sizes[1]) / len(sizes[1])) for v in sum(sizes, []))
        assert row["shift"] == pytest.approx(spread)


def test_drift_of_nothing(spark):
    none = spark.createDataFrame([], "arrived_at timestamp_ntz, site int, revenue double")
    assert arrival_drift(none, ["site"], ["revenue"]).count() == 0
