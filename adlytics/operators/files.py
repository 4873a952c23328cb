"""Checks over export files: re-delivered copies, per-file audits and
arrival delays.

All are aggregations keyed by file or by day; no file's lines are ever
gathered into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.columns import CLEAN_COLUMNS
from adlytics.sources import exports


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per file: its arrival time and a fingerprint of its content.

    A file's content is its set of ``(line_no, line)`` pairs, so the
    fingerprint combines per-line hashes with XOR, which ignores the order
    rows are met in and needs no sort. Two independent 64-bit hashes and the
    line count make a 129-bit key; files with equal content always share it,
    and different files collide with negligible probability.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("content"))
    return lines.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("_lines"),
        F.bit_xor(h1).alias("_h1"),
        F.bit_xor(h2).alias("_h2"),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once with identical content: one row per file
    in such a group, with the group's earliest-arrived file (ties broken by
    the smaller name) as ``original_file`` and the group size as ``copies``."""
    prints = file_fingerprints(lines)
    key = ["_lines", "_h1", "_h2"]
    groups = (
        prints.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("original_file"),
        )
        .filter(F.col("copies") >= 2)
    )
    return prints.join(groups, key).select("file_name", "original_file", "copies")


def file_audit(parsed: DataFrame) -> DataFrame:
    """Per file: arrival time, delivery day from the ``dt=`` part of its name,
    stored lines, data lines, valid and rejected lines, and the first and
    last event day among its valid records."""
    kind = F.col("kind")
    day = F.to_date(F.col("date"))
    valid_day = F.when(kind == exports.VALID, day)
    out = parsed.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kind.isin(exports.VALID, exports.REJECTED)).alias("data_lines"),
        F.count_if(kind == exports.VALID).alias("valid_lines"),
        F.min(valid_day).alias("first_event_day"),
        F.max(valid_day).alias("last_event_day"),
    )
    delivery_day = F.try_to_date(
        F.regexp_extract("file_name", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd"
    )
    return out.select(
        "file_name",
        "arrived_at",
        delivery_day.alias("delivery_day"),
        "lines",
        "data_lines",
        "valid_lines",
        (F.col("data_lines") - F.col("valid_lines")).alias("rejected_lines"),
        "first_event_day",
        "last_event_day",
    )


def delay_hours(arrived_at: str = "arrived_at", event_time: str = "date"):
    """Hours from the end of the record's calendar day (midnight starting the
    next day) to its file's arrival; negative when it arrived earlier."""
    day_end = F.date_add(F.to_date(F.col(event_time)), 1).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", day_end, F.col(arrived_at))
    return micros / F.lit(3_600_000_000.0)


def late_rows_by_day(records: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per event day: records, records later than ``late_after_hours`` after
    the day ended, and the longest delay in hours. NULL dates are left out."""
    delay = delay_hours()
    return (
        records.filter(F.col("date").isNotNull())
        .select(F.to_date("date").alias("event_day"), delay.alias("_delay"))
        .groupBy("event_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_delay") > F.lit(late_after_hours)).alias("late_rows"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )


def late_file_revisions(records: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """How late files changed the totals of each event day.

    One row per event day and arrival day with at least one record later than
    ``late_after_hours`` after the event day ended: ``late_records`` (repeats
    included), ``new_records`` (distinct clean records not seen before), the
    impressions and revenue these add, and the totals before them. A record
    counts from its first arrival. NULL dates are left out; a record without an
    arrival time counts as on time.
    """
    record = ["event_day", *[c for c in CLEAN_COLUMNS if c != "date"]]
    # NULL for records that came on time, which are before any late ones.
    late_day = F.when(delay_hours() > F.lit(late_after_hours), F.to_date("arrived_at"))
    arrivals = (
        records.filter(F.col("date").isNotNull())
        .withColumns({"event_day": F.to_date("date"), "arrival_day": late_day})
        .groupBy(*record, "arrival_day")
        .agg(F.count(F.lit(1)).alias("_records"))
    )
    order = Window.partitionBy(*record).orderBy(F.col("arrival_day").asc_nulls_first())
    is_new = F.col("_order") == 1
    days = (
        arrivals.withColumn("_order", F.row_number().over(order))
        .groupBy("event_day", "arrival_day")
        .agg(
            F.sum("_records").alias("late_records"),
            F.count_if(is_new).alias("new_records"),
            F.coalesce(F.sum(F.when(is_new, F.col("total_impressions"))), F.lit(0)).alias("impressions_change"),
            F.coalesce(F.sum(F.when(is_new, F.col("total_revenue"))), F.lit(0.0)).alias("revenue_change"),
        )
    )
    earlier = (
        Window.partitionBy("event_day")
        .orderBy(F.col("arrival_day").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return days.select(
        "event_day",
        "arrival_day",
        "late_records",
        "new_records",
        F.coalesce(F.sum("impressions_change").over(earlier), F.lit(0)).alias("impressions_before"),
        "impressions_change",
        F.coalesce(F.sum("revenue_change").over(earlier), F.lit(0.0)).alias("revenue_before"),
        "revenue_change",
    ).filter(F.col("arrival_day").isNotNull())
