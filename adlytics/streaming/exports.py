"""Streaming jobs over arriving export files, chained through tables.

* :func:`start_ingest` reads newly arrived line files and, per micro-batch,
  parses them into typed records and quarantined lines. Each batch is
  written to its own ``batch_id`` partition with dynamic overwrite, so a
  batch replayed after a failure replaces its own output; the checkpoint
  remembers which source files were processed, so a restart resumes where
  it stopped and every file is processed once.
* :func:`start_dedup` appends each distinct clean record once, whichever
  copy came first, to a table partitioned by day. A batch is compared only
  with the days it touches.
* :func:`start_daily_totals` also keeps daily impressions and revenue, by
  summing the touched days of that table anew.
* :func:`start_watermarked_totals` closes each day a fixed number of hours
  after it ends: a record arriving later is counted as dropped instead of
  entering the totals, and a day's totals are emitted to a closed-days
  table once the arrivals have passed its closing time.

Input files must each hold whole export files (all lines of a file arrive
together), which is how export files are delivered. The tables themselves
are the memory of what has been seen, so the jobs keep no streaming state
that grows with the records.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlytics.columns import CLEAN_COLUMNS, DECLARED_FIELDS, IMPRESSIONS, REVENUE, struct_type
from adlytics.sources import exports

LINES_SCHEMA = "file_name string, arrived_at timestamp_ntz, line_no bigint, line string"
BATCH = "batch_id"
#: The name that Spark gives to the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _overwrite_partitions(df: DataFrame, path: str, *partition: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition)
        .parquet(path)
    )


def read_line_stream(
    spark: SparkSession, source_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet line files landing anywhere under ``source_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def records_schema(fields: Sequence[tuple[str, str]] = DECLARED_FIELDS):
    s = struct_type([("file_name", "string"), ("line_no", "bigint")] + list(fields))
    return s.add("arrived_at", "timestamp_ntz").add(BATCH, "long")


def start_ingest(
    lines: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    fields: Sequence[tuple[str, str]] = DECLARED_FIELDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving lines into ``out_dir/records`` and ``out_dir/quarantine``."""
    records_path = os.path.join(out_dir, "records")
    quarantine_path = os.path.join(out_dir, "quarantine")
    fields = list(fields)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = exports.outcomes(exports.parse_lines(batch, fields), fields).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tag = F.lit(batch_id).cast("long").alias(BATCH)
            _overwrite_partitions(exports.records(parsed, fields).select("*", tag), records_path, BATCH)
            _overwrite_partitions(exports.rejects(parsed).select("*", tag), quarantine_path, BATCH)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_record_stream(
    spark: SparkSession, out_dir: str, fields: Sequence[tuple[str, str]] = DECLARED_FIELDS
) -> DataFrame:
    """Stream the typed records written by :func:`start_ingest`."""
    return spark.readStream.schema(records_schema(fields)).parquet(os.path.join(out_dir, "records"))


def read_records(
    spark: SparkSession, out_dir: str, fields: Sequence[tuple[str, str]] = DECLARED_FIELDS
) -> DataFrame:
    """The typed records ingested so far, as a table."""
    return spark.read.schema(records_schema(fields)).parquet(os.path.join(out_dir, "records"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "file_name string, line_no bigint, line string, reason string, column_name string, batch_id long"
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "quarantine"))


def clean_columns(records: DataFrame, *keep: str) -> DataFrame:
    """Records reduced to the clean columns (plus ``keep``) with the time cut
    to its day. A revenue of minus zero becomes zero, which streams would
    otherwise tell apart."""
    clean = {"date": F.to_date("date"), REVENUE: F.when(F.col(REVENUE) == 0, 0.0).otherwise(F.col(REVENUE))}
    return records.select(*[clean.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS], *keep)


def _read_or_empty(spark: SparkSession, path: str, schema, days: list | None = None) -> DataFrame:
    """A table a stream writes, or no rows if the stream has written nothing yet.

    With ``days``, of which one may be None, only the folders of those days are
    listed and read, so a batch costs the same however long the table's history is.
    """
    folders = path
    if days is not None:
        names = sorted(NO_DAY if d is None else str(d) for d in days)
        folders = os.path.join(path, f"date={{{','.join(names)}}}")
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(folders)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def _append_new(rows: DataFrame, batch_id: int, path: str) -> list:
    """Append the distinct ``rows`` that the table at ``path`` lacks; returns
    the days they are of.

    The table has a partition per day and batch. Only the days of ``rows``
    are read, without what this batch has written before, so a replayed
    batch replaces its own rows.
    """
    days = [r[0] for r in rows.select("date").distinct().collect()]
    if days:
        schema = struct_type([*rows.dtypes, (BATCH, "bigint")])
        seen = _read_or_empty(rows.sparkSession, path, schema, days).filter(F.col(BATCH) != batch_id)
        new = (
            rows.withColumn("seen", F.lit(False))
            .unionByName(seen.drop(BATCH).withColumn("seen", F.lit(True)))
            .groupBy(*rows.columns)
            .agg(F.max("seen").alias("seen"))
            .filter(~F.col("seen"))
            .drop("seen")
        )
        tagged = new.withColumn(BATCH, F.lit(batch_id).cast("long")).hint("rebalance", F.col("date"))
        _overwrite_partitions(tagged, path, "date", BATCH)
    return days


def start_dedup(
    records: DataFrame, clean_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Append each distinct clean record once to the table at ``clean_path``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _append_new(clean_columns(batch), batch_id, clean_path)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_clean(spark: SparkSession, clean_path: str, days: list | None = None) -> DataFrame:
    """The distinct clean records so far, of all days or of ``days`` only."""
    types = dict(DECLARED_FIELDS, date="date")
    schema = struct_type([(c, types[c]) for c in CLEAN_COLUMNS])
    return _read_or_empty(spark, clean_path, schema, days).select(*CLEAN_COLUMNS)


def _update_totals(spark: SparkSession, clean_path: str, totals_path: str, days: list) -> None:
    """Sum the given days of the clean table anew; records without a day have no total."""
    dated = [d for d in days if d is not None]
    if not dated:
        return
    totals = read_clean(spark, clean_path, dated).groupBy("date").agg(
        F.sum(IMPRESSIONS).alias("daily_impressions"), F.sum(REVENUE).alias("daily_revenue")
    )
    _overwrite_partitions(totals, totals_path, "date")


def start_daily_totals(
    records: DataFrame, clean_path: str, totals_path: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Daily impressions and revenue of the distinct clean records, kept up to
    date in a table partitioned by day. The records go to ``clean_path`` as
    with :func:`start_dedup`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        days = _append_new(clean_columns(batch), batch_id, clean_path)
        _update_totals(batch.sparkSession, clean_path, totals_path, days)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    schema = "daily_impressions bigint, daily_revenue double, date date"
    return _read_or_empty(spark, totals_path, schema).select(
        "date", "daily_impressions", "daily_revenue"
    )


def closing_time(day: Column, close_after_hours: int) -> Column:
    """When a day closes: ``close_after_hours`` after its end."""
    day_end = F.date_add(day, 1).cast("timestamp_ntz")
    return day_end + F.make_dt_interval(F.lit(0), F.lit(close_after_hours))


def start_watermarked_totals(
    records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    close_after_hours: int = 48,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily totals that close each day ``close_after_hours`` after it ends.

    A record is late when its file arrived after its day closed; it never
    enters the totals and is counted as dropped instead, repeats included
    (each file and line once). Under ``out_dir`` the job keeps the distinct
    on-time records, the late lines, the totals per day, and the closed days.

    The latest arrival of any record, also a late or repeated one, is the
    clock. A day is emitted to the closed days when the clock passes its
    closing time, and again if an on-time record of it is read only later.
    """
    on_time_path, late_path, totals_path, closed_path, clock_path = (
        os.path.join(out_dir, t) for t in ("on_time", "late", "totals", "closed", "clock")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.filter(F.col("date").isNotNull())
        day = F.to_date("date")
        late = F.col("arrived_at") > closing_time(day, close_after_hours)
        days = _append_new(clean_columns(dated.filter(~late)), batch_id, on_time_path)
        _update_totals(spark, on_time_path, totals_path, days)
        _append_new(dated.filter(late).select(day.alias("date"), "file_name", "line_no"), batch_id, late_path)

        # Text keeps times without a zone as they are on their way through Python.
        clock = _read_or_empty(spark, clock_path, "seen_until timestamp_ntz")
        before = clock.agg(F.max("seen_until").cast("string")).first()[0]
        latest = batch.agg(F.max("arrived_at").alias("seen_until")).select(
            F.greatest("seen_until", F.lit(before).cast("timestamp_ntz")).cast("string")
        ).first()[0]
        if latest is None:
            return
        closes = closing_time(F.col("date"), close_after_hours)
        opened = F.lit(before is None) | (closes > F.lit(before).cast("timestamp_ntz"))
        closed = read_daily_totals(spark, totals_path).filter(
            (closes <= F.lit(latest).cast("timestamp_ntz")) & (opened | F.col("date").isin(days))
        )
        _overwrite_partitions(closed, closed_path, "date")
        # Moved last, so a batch that fails before emits its days when it is replayed.
        if latest != before:
            now = spark.range(1).select(F.lit(latest).cast("timestamp_ntz").alias("seen_until"))
            _overwrite_partitions(now.withColumn("arrival_day", F.to_date("seen_until")), clock_path, "arrival_day")

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def read_watermarked_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-day totals of on-time records with the late records counted."""
    totals = read_daily_totals(spark, os.path.join(out_dir, "totals"))
    late = _read_or_empty(spark, os.path.join(out_dir, "late"), "date date, file_name string, line_no bigint")
    dropped = late.groupBy("date").agg(F.count(F.lit(1)).alias("dropped_rows"))
    return totals.join(dropped, "date", "full").select(
        "date",
        "daily_impressions",
        "daily_revenue",
        F.coalesce("dropped_rows", F.lit(0)).cast("long").alias("dropped_rows"),
    )
