"""Streaming jobs on hand-built export files arriving in three drops, with a
restart between drops: final tables equal the batch results."""

import datetime as dt
import os
import tempfile

from adlytics.columns import AD_COLUMNS
from adlytics.plans import exports as batch
from adlytics.sources import exports
from adlytics.streaming import exports as streams

HEADER = ",".join(AD_COLUMNS)


def _line(day, hour, site, imp, rev):
    return f"2025-04-{day:02d} {hour:02d}:00:00,{site},2,3,1,5,6,7,8,1,1,9,{imp},{rev},4,5,100"


# Made-up export files for the test: (name, arrival, lines). The retry file
# repeats file a; file c carries a late row for April 1 and a bad line.
FILES = [
    ("exports/dt=2025-04-01/a.csv", dt.datetime(2025, 4, 2, 3), [HEADER, _line(1, 0, 1, 10, 0.5), _line(1, 5, 1, 10, 0.5), _line(1, 0, 2, 7, 0.25)]),
    ("exports/dt=2025-04-02/b.csv", dt.datetime(2025, 4, 3, 3), [HEADER, _line(2, 0, 1, 3, 1.0), "", _line(2, 1, 1, 3, "x")]),
    ("exports/dt=2025-04-01/a_retry1.csv", dt.datetime(2025, 4, 4, 1), [HEADER, _line(1, 0, 1, 10, 0.5), _line(1, 5, 1, 10, 0.5), _line(1, 0, 2, 7, 0.25)]),
    ("exports/dt=2025-04-05/c.csv", dt.datetime(2025, 4, 6, 2), [HEADER, _line(5, 0, 3, 11, 2.0), _line(1, 0, 9, 100, 9.0), "a,b"]),
]
SCHEMA = "file_name string, arrived_at timestamp_ntz, line_no bigint, line string"


def _rows(files):
    return [(f, a, i, line) for f, a, lines in files for i, line in enumerate(lines, start=1)]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_streams_resume_and_match_batch(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    source, bronze, ck = (os.path.join(run, p) for p in ("source", "bronze", "ck"))
    all_lines = spark.createDataFrame(_rows(FILES), SCHEMA)

    for i, drop in enumerate([FILES[:2], FILES[2:3], FILES[3:]]):
        spark.createDataFrame(_rows(drop), SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"drop{i}"))
        lines = streams.read_line_stream(spark, source)
        streams.start_ingest(lines, bronze, os.path.join(ck, "ingest")).awaitTermination()
        records = streams.read_record_stream(spark, bronze)
        jobs = {
            "dedup": lambda: streams.start_dedup(records, os.path.join(run, "clean"), os.path.join(ck, "dedup")),
            "totals": lambda: streams.start_daily_totals(
                records, os.path.join(run, "totals_clean"), os.path.join(run, "totals"), os.path.join(ck, "totals")
            ),
            "wm": lambda: streams.start_watermarked_totals(records, os.path.join(run, "wm"), os.path.join(ck, "wm")),
        }
        for name, start in jobs.items():
            start().awaitTermination()
            # Without its commit the batch is replayed, as after a failure at its end.
            for commit in (str(i), f".{i}.crc"):
                os.remove(os.path.join(ck, name, "commits", commit))
            start().awaitTermination()

    parsed = exports.parse_lines(all_lines)
    expected_records = exports.records(parsed).drop("arrived_at")
    assert _bag(streams.read_records(spark, bronze).drop("arrived_at", "batch_id")) == _bag(expected_records)
    quarantine = streams.read_quarantine(spark, bronze).drop("batch_id")
    assert _bag(quarantine) == _bag(exports.rejects(parsed))

    clean = batch.clean_export_records_of(exports.records(parsed))
    assert _bag(streams.read_clean(spark, os.path.join(run, "clean"))) == _bag(clean)
    assert streams.read_clean(spark, os.path.join(run, "clean")).count() == 5

    totals = {r["date"]: (r["daily_impressions"], r["daily_revenue"]) for r in streams.read_daily_totals(spark, os.path.join(run, "totals")).collect()}
    assert totals == {dt.date(2025, 4, 1): (117, 9.75), dt.date(2025, 4, 2): (3, 1.0), dt.date(2025, 4, 5): (11, 2.0)}

    wm = {r["date"]: tuple(r)[1:] for r in streams.read_watermarked_totals(spark, os.path.join(run, "wm")).collect()}
    # April 1 closes on April 4 at 00:00: the retry of file a (3 lines,
    # April 4 01:00) and the April 1 row of file c (April 6) come too late.
    assert wm == {
        dt.date(2025, 4, 1): (17, 0.75, 4),
        dt.date(2025, 4, 2): (3, 1.0, 0),
        dt.date(2025, 4, 5): (11, 2.0, 0),
    }
    closed = spark.read.parquet(os.path.join(run, "wm", "closed"))
    assert {r["date"] for r in closed.collect()} == {dt.date(2025, 4, 1), dt.date(2025, 4, 2)}

    # Running again with nothing new changes nothing.
    lines = streams.read_line_stream(spark, source)
    streams.start_ingest(lines, bronze, os.path.join(ck, "ingest")).awaitTermination()
    assert _bag(streams.read_records(spark, bronze).drop("arrived_at", "batch_id")) == _bag(expected_records)
