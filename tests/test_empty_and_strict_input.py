"""Reports over a table without rows, and text that is almost a valid value."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlytics.columns import DECLARED_FIELDS
from adlytics.functions import dates, text
from adlytics.plans import delivery
from adlytics.sources import read_csv
from adlytics.streaming import exports as streams


@pytest.fixture(scope="module")
def empty(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    delivery.delivery(spark, f"{data_root}/sf0.01").limit(0).write.parquet(f"{folder}/ad_delivery.parquet")
    return folder


def test_empty_table(spark, empty):
    assert delivery.constant_columns(spark, empty).collect() == []
    for report in (delivery.distinct_counts, delivery.approx_distinct_counts):
        assert {r[1] for r in report(spark, empty).collect()} == {0}
        assert report(spark, empty).count() == 17
    assert [tuple(r) for r in delivery.impressions_rollup_site_ad_type(spark, empty).collect()] == [("all", None, None, None)]
    assert delivery.daily_impressions_forecast(spark, empty).collect() == []
    assert delivery.channel_revenue_trend(spark, empty).collect() == []


def test_a_line_end_is_no_part_of_a_value(spark):
    df = spark.createDataFrame([("1\r", "1.5\n", "2025-04-01 00:00:00\r")], "i string, d string, t string")
    row = df.select(
        text.is_int32_text(F.col("i")), text.is_int64_text(F.col("i")), text.is_double_text(F.col("d")),
        text.is_timestamp_text(F.col("t")), dates.strict_day(F.col("t")).isNotNull(),
    ).first()
    assert not any(row)


def test_csv_with_a_schema_uses_the_time_format(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,site_id\n02/04/2025 10:00:00,3\n")
    rows = read_csv(
        spark, str(tmp_path), spark.createDataFrame([], "date timestamp_ntz, site_id int").schema, "dd/MM/yyyy HH:mm:ss"
    ).collect()
    assert [tuple(r) for r in rows] == [(dt.datetime(2025, 4, 2, 10), 3)]


def test_late_and_repeated_records_close_days(spark, tmp_path):
    fields = ", ".join(f"`{n}` {'timestamp_ntz' if t.startswith('timestamp') else t}" for n, t in DECLARED_FIELDS)
    schema = f"{fields}, file_name string, line_no long, arrived_at timestamp_ntz"

    def land(day: int, arrived: int, revenue: float) -> None:
        values = {n: 1 for n, t in DECLARED_FIELDS} | {"date": dt.datetime(2025, 4, day), "total_revenue": revenue}
        row = (*values.values(), f"f{day}-{arrived}", 2, dt.datetime(2025, 4, arrived))
        spark.createDataFrame([row], schema).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        streams.start_watermarked_totals(stream, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()

    land(1, 2, 0.0)
    land(1, 2, -0.0)
    assert streams.read_daily_totals(spark, str(tmp_path / "out" / "closed")).collect() == []
    land(1, 9, 5.0)  # late: it doesn't count, but shows that the day is over
    closed = streams.read_daily_totals(spark, str(tmp_path / "out" / "closed")).collect()
    assert [tuple(r) for r in closed] == [(dt.date(2025, 4, 1), 1, 0.0)]
