"""The CSV job gives the same values as the reports on the typed table."""

import datetime as dt

import pytest

from adlytics.plans import csv_report, delivery, series
from adlytics.sources import read_ad_delivery

DAY = dt.date(2025, 4, 1)


@pytest.mark.parametrize("declared", [False, True])
def test_reports_from_csv_files(spark, data_root, tmp_path, declared):
    tables_dir = f"{data_root}/odd"
    records = read_ad_delivery(spark, tables_dir)
    columns = records.columns if declared else records.columns[::-1]
    records.select(*columns).write.option("timestampNTZFormat", "dd/MM/yyyy HH:mm:ss").csv(str(tmp_path / "csv"), header=True)
    schema = records.schema if declared else None
    rows = csv_report.run(spark, str(tmp_path / "csv"), str(tmp_path / "out"), schema, "dd/MM/yyyy HH:mm:ss").collect()
    for name, (keys, _, amount, second) in csv_report.REPORTS.items():
        found = sorted((r for r in rows if r.report == name), key=lambda r: r.position)
        expected = getattr(delivery, name)(spark, tables_dir).orderBy(*keys).collect()
        assert [r.position for r in found] == list(range(1, len(expected) + 1))
        assert [r.key_1 for r in found] == [None if e[keys[0]] is None else str(e[keys[0]]) for e in expected]
        assert [r.amount for r in found] == pytest.approx([e[amount] for e in expected], nan_ok=True)
        if second:
            assert [r.second_amount for r in found] == pytest.approx([e[second] for e in expected])


def test_reports_on_group_totals_equal_those_on_records(spark, tmp_path):
    rows = [(None, None, 1, 2, None, 5, 1.5), (None, 1, None, 2, 7, None, None), (DAY, 1, 1, None, 7, 3, 0.25), (DAY, 1, 1, 3, None, 4, 2.0)]
    rows += [(DAY, 2, 1, 2, 8, 0, 0.0), (DAY + dt.timedelta(3), 2, None, 3, 8, 9, None)]
    schema = "date date, site_id int, ad_type_id int, advertiser_id int, monetization_channel_id int, total_impressions int, total_revenue double"
    for name, kept in (("some", rows), ("none", [])):
        spark.createDataFrame(kept, schema).write.parquet(str(tmp_path / name))
        clean = spark.read.parquet(str(tmp_path / name))
        totals = delivery.group_totals(clean)
        by_group, records = delivery.records_by_group(totals), dict.fromkeys(delivery.GROUPS, clean)
        pairs = [(csv_report.reports_of(by_group)[n], df) for n, df in csv_report.reports_of(records).items()]
        pairs += [(series.all_series(clean, by_group)[c], df) for c, df in series.all_series(clean).items()]
        pairs += [(delivery.grouped_reports_of(clean, by_group), delivery.grouped_reports_of(clean))]
        pairs += [(delivery.time_series_report_of(by_group["day"]), delivery.time_series_report_of(clean))]
        for found, expected in pairs:
            assert found.dtypes == expected.dtypes
            assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
        # However many kinds of groups there are, the records are read once.
        assert totals._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
