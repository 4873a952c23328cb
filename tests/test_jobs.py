"""Jobs that write tables: each output equals the lazily computed result,
reruns change nothing, and every required output is written."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from adlytics.columns import CLEAN_COLUMNS
from adlytics.plans import day_overwrite, delivery, exports, pipeline, series
from adlytics.sources import exports as export_lines
from adlytics.sources.tables import read_export_lines


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_report_run_writes_every_output(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="report-run-")
    series_dir = pipeline.run_report(spark, tables_dir, out)
    for name in ["parsed_lines", "export_quarantine", "schema_conformance", "conformance_status", "preview_rows", "summary_raw",
                 "distinct_counts", "clean", "summary_clean", "grouped_reports", "time_series_report"]:
        assert os.path.isdir(os.path.join(out, name)), name
    written = {n: spark.read.parquet(os.path.join(out, n)) for n in ("export_quarantine", "schema_conformance")}
    assert _bag(written["export_quarantine"]) == _bag(exports.export_quarantine(spark, tables_dir))
    assert _bag(written["schema_conformance"]) == _bag(exports.schema_conformance(spark, tables_dir))
    failed = [r["name"] for r in written["schema_conformance"].orderBy("position").collect() if not r["type_matches"]]
    status = spark.read.parquet(os.path.join(out, "conformance_status")).collect()
    assert [(r["conforms"], r["failed_fields"]) for r in status] == [(not failed, failed)]
    got = series.read_series(spark, series_dir)
    clean = exports.clean_export_records_of(exports.export_records(spark, tables_dir))
    expected = None
    for chart, s in series.all_series(clean).items():
        part = series.with_chart(s, chart)
        expected = part if expected is None else expected.unionByName(part)
    assert _bag(got) == _bag(expected)
    assert {r["chart"]: (r["title"], r["mode"]) for r in got.collect()}[
        "Revenue_over_Advertiser"
    ] == ("Total Revenue across Advertiser", "markers")
    # A second run over the same files gives the same rows.
    again = series.read_series(spark, pipeline.run_report(spark, tables_dir, tempfile.mkdtemp()))
    assert _bag(again) == _bag(got)


def test_series_rewrite_replaces(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    got = series.series_write_roundtrip(spark, tables_dir)
    lazy = series.series_daily_revenue(spark, tables_dir).collect()
    rows = got.filter("chart = 'revenue_time_series'").select("position", "x", "y").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, lazy))
    assert got.count() == got.select("chart", "position").distinct().count()


def test_clean_ad_records_written(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="clean-")
    path = delivery.write_clean_ad_records(spark, tables_dir, out)
    written = spark.read.parquet(path)
    assert written.columns == list(CLEAN_COLUMNS)
    assert _bag(written) == _bag(delivery.clean_delivery(spark, tables_dir))
    assert os.path.isdir(os.path.join(out, "summary_clean"))


def test_day_overwrite_converges_and_reruns_change_nothing(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="days-")
    path = day_overwrite.maintain_clean_table(spark, tables_dir, out)
    final = day_overwrite.read_clean_table(spark, path)
    expected = exports.clean_export_records_of(exports.export_records(spark, tables_dir))
    assert _bag(final) == _bag(expected)

    lines = read_export_lines(spark, tables_dir)
    fields = exports.declared(spark, tables_dir)
    days = day_overwrite.arrival_days(lines)
    day_overwrite.run_day(lines, fields, days[3], os.path.join(out, "staging"), path)
    assert _bag(day_overwrite.read_clean_table(spark, path)) == _bag(expected)


def test_records_of_several_arrivals_are_kept_once(spark):
    day, later = dt.date(2025, 4, 1), dt.date(2025, 4, 2)
    names = day_overwrite.CLEAN_COLUMNS
    schema = ", ".join(f"{c} {'date' if c == 'date' else 'int'}" for c in names) + ", event_day date, arrival_day date"

    def record(event, arrival, *values):
        return (event, *values, *[None] * (len(names) - 1 - len(values)), event, arrival)

    rows = [record(day, day, i) for i in range(9)] + [record(day, later, i) for i in range(7, 12)]
    rows += [record(day, None, 8), record(day, None, None, 8), record(None, None, 1), record(None, day, 1), record(None, day, 2)]
    staged = spark.createDataFrame(rows, schema)
    assert _bag(day_overwrite.distinct_staged(staged)) == _bag(staged.select(*names).distinct())
    # The records of a single arrival are distinct already and are only copied.
    first = day_overwrite.distinct_staged(staged.where(F.col("arrival_day") == day).where("event_day is not null"))
    assert first.count() == 9 and "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert day_overwrite.distinct_staged(staged.limit(0)).collect() == []


def test_day_overwrite_replaces_only_touched_days(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="days-")
    lines = read_export_lines(spark, tables_dir)
    fields = exports.declared(spark, tables_dir)
    staging, clean = os.path.join(out, "staging"), os.path.join(out, "clean")
    days = day_overwrite.arrival_days(lines)
    for d in days[:5]:
        day_overwrite.run_day(lines, fields, d, staging, clean)
    before = {p for p in os.listdir(clean) if p.startswith("date=")}
    mtimes = {p: os.path.getmtime(os.path.join(clean, p)) for p in before}
    touched = day_overwrite.run_day(lines, fields, days[5], staging, clean)
    touched_dirs = {f"date={d}" if d is not None else "date=__HIVE_DEFAULT_PARTITION__" for d in touched}
    for p in before - touched_dirs:
        assert os.path.getmtime(os.path.join(clean, p)) == mtimes[p]


def test_report_pipeline_on_typed_records(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    got = pipeline.report_pipeline(spark, tables_dir)
    clean = delivery.clean_delivery(spark, tables_dir)
    expected = None
    for chart, s in series.all_series(clean).items():
        part = series.with_chart(s, chart)
        expected = part if expected is None else expected.unionByName(part)
    assert _bag(got) == _bag(expected)


def test_files_without_arrival_time_are_loaded(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="unknown-")
    lines = read_export_lines(spark, tables_dir)
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").limit(2).collect()]
    known = F.when(F.col("file_name") != names[0], F.col("arrived_at"))
    lines = lines.filter(F.col("file_name").isin(names)).withColumn("arrived_at", known)
    fields = exports.declared(spark, tables_dir)
    days = day_overwrite.arrival_days(lines)
    assert days[0] is None and len(days) == 2
    for d in days:
        day_overwrite.run_day(lines, fields, d, os.path.join(out, "staging"), os.path.join(out, "clean"))
    expected = exports.clean_export_records_of(export_lines.records(export_lines.parse_lines(lines, fields), fields))
    assert _bag(day_overwrite.read_clean_table(spark, os.path.join(out, "clean"))) == _bag(expected)


def test_a_run_without_records_rebuilds_nothing(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="nothing-")
    staging, clean = os.path.join(out, "staging"), os.path.join(out, "clean")
    fields = exports.declared(spark, tables_dir)
    lines = read_export_lines(spark, tables_dir)
    day = day_overwrite.arrival_days(lines)[1]
    assert day_overwrite.run_day(lines.filter("line_no = 1"), fields, day, staging, clean) == []
    assert day_overwrite.run_day(lines.filter("false"), fields, day, staging, clean) == []
    # Records without a time are a day of their own.
    header = ",".join(n for n, _ in fields)
    rows = [("a.csv", day, 1, header), ("a.csv", day, 2, "," * (len(fields) - 1))]
    undated = spark.createDataFrame(rows, "file_name string, arrived_at date, line_no long, line string")
    undated = undated.withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    assert day_overwrite.run_day(undated, fields, day, staging, clean) == [None]
    assert [r["date"] for r in day_overwrite.read_clean_table(spark, clean).collect()] == [None]
