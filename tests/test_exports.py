"""Export-file jobs checked against a plain-Python statement of the rules
and on hand-built files holding each kind of fault."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adlytics.columns import AD_COLUMNS, CLEAN_COLUMNS, DECLARED_FIELDS
from adlytics.operators import files
from adlytics.plans import exports as jobs
from adlytics.sources import exports, inference
from tests.export_rules import parse, parse_double, parse_int, parse_ts
from adlytics.plans import exports_sql
from tests.oracle import assert_same_rows

FIELDS = list(DECLARED_FIELDS)


def _rows(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "ad_export_lines.parquet")).to_pylist()
    return [(r["file_name"], r["arrived_at"], r["line_no"], r["line"]) for r in t]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, parse(_rows(tables_dir), FIELDS)


def test_export_load_matches_rules(spark, folder):
    tables_dir, (records, _, _) = folder
    got = {(r["file_name"], r["line_no"]): r for r in jobs.export_load(spark, tables_dir).collect()}
    assert len(got) == len(records)
    for fname, no, _, values in records:
        row = got[(fname, no)]
        for n in AD_COLUMNS:
            assert _same(row[n], values[n]), (fname, no, n, row[n], values[n])


def test_quarantine_matches_rules(spark, folder):
    tables_dir, (_, rejects, _) = folder
    got = sorted(tuple(r) for r in jobs.export_quarantine(spark, tables_dir).collect())
    assert got == sorted(rejects, key=lambda r: (r[0], r[1]))


def test_normalize_date_text(spark, folder):
    tables_dir, (_, _, full) = folder
    expected = {}
    for fname, no, by_name in full:
        text = by_name["date"]
        ts = parse_ts(text) if len(text) == 19 else None
        expected[(fname, no)] = (text, ts.date() if ts else None)
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.normalize_date_text(spark, tables_dir).collect()}
    assert got == expected


def test_schema_conformance(spark, folder):
    tables_dir, (_, _, full) = folder
    got = {r["name"]: r for r in jobs.schema_conformance(spark, tables_dir).collect()}
    for pos, (name, declared_type) in enumerate(FIELDS, start=1):
        values = [b[name] for _, _, b in full if b[name] != ""]
        if not values:
            inferred = "string"
        elif all(parse_int(v) is not None for v in values):
            inferred = "integer"
        elif all(parse_int(v, 64) is not None for v in values):
            inferred = "bigint"
        elif all(parse_double(v) is not None for v in values):
            inferred = "double"
        elif all(parse_ts(v) is not None for v in values):
            inferred = "timestamp"
        else:
            inferred = "string"
        row = got[name]
        assert row["position"] == pos
        assert row["inferred_type"] == inferred, name
        assert row["type_matches"] == (inferred == declared_type)
    assert got["viewable_impressions"]["files_misordered"] > 0
    assert got["date"]["files_misordered"] == 0


def test_file_audit_and_late_rows(spark, folder):
    tables_dir, (records, rejects, _) = folder
    audit = {r["file_name"]: r for r in jobs.export_file_audit(spark, tables_dir).collect()}
    valid = Counter(r[0] for r in records)
    rejected = Counter(r[0] for r in rejects)
    for fname, row in audit.items():
        assert row["valid_lines"] == valid[fname]
        assert row["rejected_lines"] == rejected[fname]
        days = [v["date"].date() for f, _, _, v in records if f == fname and v["date"]]
        assert row["first_event_day"] == (min(days) if days else None)
        assert row["delivery_day"] == dt.date.fromisoformat(fname.split("dt=")[1][:10])

    per_day = defaultdict(list)
    for _, _, arrived, v in records:
        if v["date"] is not None:
            day = v["date"].date()
            end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
            per_day[day].append((arrived - end).total_seconds() / 3600)
    got = {r["event_day"]: r for r in jobs.late_rows_by_day(spark, tables_dir).collect()}
    assert set(got) == set(per_day)
    for day, delays in per_day.items():
        assert got[day]["rows"] == len(delays)
        assert got[day]["late_rows"] == sum(d > 24 for d in delays)
        assert math.isclose(got[day]["max_delay_hours"], max(delays))


def test_duplicate_files(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    content = defaultdict(list)
    arrived = {}
    for fname, arr, no, line in _rows(tables_dir):
        content[fname].append((no, line))
        arrived[fname] = arr
    groups = defaultdict(list)
    for fname, lines in content.items():
        groups[tuple(sorted(lines))].append(fname)
    expected = {}
    for names in groups.values():
        if len(names) > 1:
            original = min(names, key=lambda n: (arrived[n], n))
            for n in names:
                expected[n] = (original, len(names))
    got = {r[0]: (r[1], r[2]) for r in jobs.duplicate_export_files(spark, tables_dir).collect()}
    assert got == expected and expected
    assert_same_rows(jobs.duplicate_export_files(spark, tables_dir), jobs.DUPLICATE_EXPORT_FILES_SQL, tables_dir)


def test_clean_export_records(spark, folder):
    tables_dir, (records, _, _) = folder
    expected = {
        tuple(v[c].date() if c == "date" and v[c] else v[c] for c in CLEAN_COLUMNS)
        for _, _, _, v in records
    }
    got = jobs.clean_export_records(spark, tables_dir)
    assert got.columns == list(CLEAN_COLUMNS)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) == len(expected)


# Made-up export files for the test, one fault of each kind.
HEADER = ",".join(AD_COLUMNS)
SWAPPED = HEADER.replace("viewable_impressions,measurable_impressions", "measurable_impressions,viewable_impressions")
GOOD = "2025-04-02 10:00:00,1,2,3,4,5,6,7,8,1,1,9,100,0.5,40,60,100"


def _lines(spark, files_):
    rows = []
    for fname, arrived, lines in files_:
        for i, line in enumerate(lines, start=1):
            rows.append((fname, arrived, i, line))
    return spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, line_no bigint, line string")


def test_hand_built_faults(spark):
    t = dt.datetime(2025, 4, 3, 1, 0, 0)
    lines = _lines(
        spark,
        [
            (
                "exports/dt=2025-04-02/a.csv",
                t,
                [
                    "﻿" + HEADER + "\r",
                    GOOD + "\r",
                    "",
                    HEADER,
                    GOOD.replace("0.5", "NULL"),
                    GOOD.replace(",1,2,", ",1, 2,"),
                    GOOD.replace("2025-04-02 10:00:00", "2025-04-31 00:00:00"),
                    GOOD.replace("2025-04-02 10:00:00", "2025-04-02 10:00:00.000"),
                    GOOD.replace(",100,0.5", ",1,204,0.5"),
                    GOOD.replace(",100,0.5", ",9999999999,0.5"),
                    GOOD.replace("0.5", "1e-06"),
                    GOOD.replace("0.5", "NaN"),
                    GOOD.replace(",100,0.5", ",12.0,0.5"),
                    GOOD.replace("2025-04-02 10:00:00,", ","),
                ],
            ),
            ("exports/dt=2025-04-02/b.csv", t, [SWAPPED, GOOD]),
        ],
    )
    parsed = exports.parse_lines(lines)
    kinds = {r["line_no"]: (r["kind"], r["reason"], r["column_name"]) for r in parsed.filter(F.col("file_name").endswith("a.csv")).collect()}
    assert kinds[1] == ("header", None, None)
    assert kinds[2] == ("valid", None, None)
    assert kinds[3] == ("blank", None, None)
    assert kinds[4] == ("header", None, None)
    assert kinds[5] == ("rejected", "bad_value", "total_revenue")
    assert kinds[6] == ("rejected", "bad_value", "ad_type_id")
    assert kinds[7] == ("rejected", "bad_value", "date")
    assert kinds[8] == ("valid", None, None)
    assert kinds[9] == ("rejected", "field_count", None)
    assert kinds[10] == ("rejected", "bad_value", "total_impressions")
    assert kinds[11] == ("valid", None, None)
    assert kinds[12] == ("rejected", "bad_value", "total_revenue")
    assert kinds[13] == ("rejected", "bad_value", "total_impressions")
    assert kinds[14] == ("valid", None, None)

    recs = {(r["file_name"][-5:], r["line_no"]): r for r in exports.records(parsed).collect()}
    assert recs[("a.csv", 2)]["viewable_impressions"] == 40
    # The swapped header puts 40 under measurable_impressions.
    assert recs[("b.csv", 2)]["measurable_impressions"] == 40
    assert recs[("b.csv", 2)]["viewable_impressions"] == 60
    assert recs[("a.csv", 11)]["total_revenue"] == 1e-06
    assert recs[("a.csv", 14)]["date"] is None
    assert recs[("a.csv", 8)]["date"] == dt.datetime(2025, 4, 2, 10, 0, 0)

    dups = files.duplicate_files(lines).collect()
    assert dups == []
    conf = inference.schema_conformance(
        lines, spark.createDataFrame([(i + 1, n, t_, True) for i, (n, t_) in enumerate(FIELDS)], "position bigint, name string, type string, nullable boolean"), FIELDS
    )
    by_name = {r["name"]: r for r in conf.collect()}
    assert by_name["total_revenue"]["inferred_type"] == "string"
    assert by_name["site_id"]["inferred_type"] == "integer"
    assert by_name["total_impressions"]["inferred_type"] == "double"
    assert by_name["measurable_impressions"]["files_misordered"] == 1
    with pytest.raises(inference.SchemaMismatch):
        inference.require_conformance(conf)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.export_load, exports_sql.EXPORT_LOAD_SQL),
        (jobs.export_quarantine, exports_sql.EXPORT_QUARANTINE_SQL),
        (jobs.normalize_date_text, exports_sql.NORMALIZE_DATE_TEXT_SQL),
        (jobs.late_rows_by_day, exports_sql.LATE_ROWS_BY_DAY_SQL),
        (jobs.late_file_revisions, exports_sql.LATE_FILE_REVISIONS_SQL),
        (jobs.clean_export_records, exports_sql.CLEAN_EXPORT_RECORDS_SQL),
        (jobs.export_file_audit, exports_sql.EXPORT_FILE_AUDIT_SQL),
        (jobs.schema_conformance, exports_sql.SCHEMA_CONFORMANCE_SQL),
    ],
    ids=[
        "export_load",
        "export_quarantine",
        "normalize_date_text",
        "late_rows_by_day",
        "late_file_revisions",
        "clean_export_records",
        "export_file_audit",
        "schema_conformance",
    ],
)
def test_export_jobs_match_sql(spark, folder, job, sql):
    tables_dir, _ = folder
    assert_same_rows(job(spark, tables_dir), sql, tables_dir)


def test_csv_scan_inferred(spark, folder):
    tables_dir, (records, rejects, _) = folder
    df = jobs.csv_scan_inferred(spark, tables_dir)
    assert df.count() == len(records) + len(rejects)
    inferred = {r["name"]: r["inferred_type"] for r in jobs.schema_conformance(spark, tables_dir).collect()}
    spark_names = {"integer": "int", "bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz", "string": "string"}
    for name, data_type in df.dtypes[2:]:
        assert data_type == spark_names[inferred[name]], name


def test_late_files_change_a_days_totals_once(spark):
    day = dt.datetime(2025, 4, 2, 10)
    on_time, late, later = dt.datetime(2025, 4, 4), dt.datetime(2025, 4, 4, 0, 0, 1), dt.datetime(2025, 4, 6, 1)
    rows = [(day, 1, 10, 1.0, on_time), (day, 1, 10, 1.0, late), (day, 2, 5, None, late), (day, 2, 5, None, later),
            (day, 3, None, 0.5, later), (day, 3, None, 0.5, later), (None, 4, 7, 7.0, later)]
    records = spark.createDataFrame(
        rows, "date timestamp_ntz, site_id int, total_impressions int, total_revenue double, arrived_at timestamp_ntz"
    )
    others = [c for c in CLEAN_COLUMNS if c not in records.columns]
    got = files.late_file_revisions(records.select("*", *[F.lit(None).cast("int").alias(c) for c in others]))
    event = day.date()
    assert sorted(map(tuple, got.collect())) == [
        (event, late.date(), 2, 1, 10, 5, 1.0, 0.0),
        (event, later.date(), 3, 1, 15, 0, 1.0, 0.5),
    ]


def test_schema_conformance_reports_failure(spark, tmp_path):
    lines = [("exports/a.csv", None, 1, "site_id,total_revenue"), ("exports/a.csv", None, 2, "12,abc")]
    schema = "file_name string, arrived_at timestamp_ntz, line_no bigint, line string"
    spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/ad_export_lines.parquet")
    fields = [(1, "site_id", "integer", True), (2, "total_revenue", "double", True)]
    schema = "position bigint, name string, type string, nullable boolean"
    spark.createDataFrame(fields, schema).write.parquet(f"{tmp_path}/declared_fields.parquet")
    jobs.write_schema_conformance(spark, str(tmp_path), f"{tmp_path}/out")
    status = spark.read.parquet(f"{tmp_path}/out/conformance_status").first()
    assert (status.conforms, status.failed_fields) == (False, ["total_revenue"])


def test_kept_outcomes_hold_only_what_records_and_rejects_return(spark):
    header = ",".join(n for n, _ in FIELDS)
    texts = [header, "," * (len(FIELDS) - 1), "too,short", ""]
    rows = [("f", None, i + 1, t) for i, t in enumerate(texts)]
    parsed = exports.parse_lines(spark.createDataFrame(rows, "file_name string, arrived_at timestamp_ntz, line_no long, line string"))
    kept = exports.outcomes(parsed)
    assert not [c for c in kept.columns if c.startswith("_raw_") or c == "text"]
    assert [(r.line_no, r.line) for r in kept.orderBy("line_no").collect()] == [(2, None), (3, "too,short")]
    for part in (exports.records, exports.rejects):
        assert part(kept).collect() == part(parsed).collect() != []
