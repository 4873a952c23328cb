"""Alerts for silent sites, against a plain replay of all arrivals."""

import datetime as dt
import os
import random

from adlytics.columns import AD_COLUMNS
from adlytics.streaming import alerts
from adlytics.streaming import exports as streams

START = dt.datetime(2025, 4, 1)
HOURS_48 = dt.timedelta(hours=48)


def export_file(number, arrived_at, sites):
    """The lines of one export file with a record for each site."""
    texts = [",".join(AD_COLUMNS)] + [f"2025-04-01 00:00:00,{s},1,1,1,1,1,1,1,1,1,1,5,0.5,1,1,1" for s in sites] + ["broken"]
    return [(f"file_{number}.csv", arrived_at, i + 1, text) for i, text in enumerate(texts)]


def expected(files):
    """Each outage that a later file shows to be over 48 hours long."""
    clock = max(at for at, _ in files)
    for site in {s for _, sites in files for s in sites}:
        seen = sorted({at for at, sites in files if site in sites})
        for at, later in zip(seen, [*seen[1:], clock]):
            if later > at + HOURS_48:
                yield site, at, at + HOURS_48


def land(spark, lines, folder):
    spark.createDataFrame(lines, streams.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_each_outage_is_reported_once_in_any_batches(spark, tmp_path):
    draw, files = random.Random(6), []
    for number in range(24):
        sites = [s for s in (1, 2, 3, 4) if draw.random() < 0.3]
        files.append((START + dt.timedelta(hours=12 * number), sites))
    files += [(files[5][0] + HOURS_48, [9]), (files[5][0], [9]), (files[9][0] + HOURS_48, [])]
    files.sort()
    wanted = sorted(expected(files))
    assert len(wanted) > 5
    for size in (5, 27):
        source, out, checkpoint = (f"{tmp_path}/{size}/{name}" for name in ("source", "out", "checkpoint"))
        for start in range(0, len(files), size):
            part = [line for i, f in enumerate(files[start : start + size]) for line in export_file(start + i, *f)]
            land(spark, part, source)
            alerts.start_site_alerts(streams.read_line_stream(spark, source), out, checkpoint).awaitTermination()
            reached = files[: start + size]
            assert sorted(tuple(r) for r in alerts.read_site_alerts(spark, out).collect()) == sorted(expected(reached))
    # A batch whose end wasn't recorded is repeated, and replaces what it wrote.
    commits = sorted(os.listdir(f"{tmp_path}/5/checkpoint/commits"), key=lambda name: (len(name), name))
    last = [name for name in commits if not name.startswith(".")][-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{tmp_path}/5/checkpoint/commits/{name}"):
            os.remove(f"{tmp_path}/5/checkpoint/commits/{name}")
    alerts.start_site_alerts(streams.read_line_stream(spark, f"{tmp_path}/5/source"), f"{tmp_path}/5/out", f"{tmp_path}/5/checkpoint").awaitTermination()
    assert sorted(tuple(r) for r in alerts.read_site_alerts(spark, f"{tmp_path}/5/out").collect()) == wanted
