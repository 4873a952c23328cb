"""A clean table partitioned by day, maintained as export files arrive.

Files are processed in runs, one per calendar day of arrival. A run

1. parses only its own files and writes their distinct clean records to a
   staging table partitioned by event day and arrival day, replacing that
   run's earlier output, so a rerun leaves one copy;
2. finds the event days its records touch (late rows reach back days);
3. recomputes the clean records of exactly those days from all files
   arrived so far, reading only those days' staging partitions, and
   replaces those day partitions of the clean table; other days stay.

Late rows touch a day many times, but most of its records arrive together and
are distinct already. So only the later ones, and what may equal them, are
shuffled to find copies.

Both writes use dynamic partition overwrite, so repeating a run changes
nothing; it rebuilds from everything staged, so even repeating an older run
after later ones changes nothing. A NULL date is one day, stored in Spark's
default partition.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.columns import CLEAN_COLUMNS, CONSTANT_COLUMNS, DECLARED_FIELDS, struct_type
from adlytics.operators import cleaning
from adlytics.plans import exports as export_jobs
from adlytics.sources import exports
from adlytics.sources.tables import read_export_lines
from adlytics.storage import new_run_dir

EVENT_DAY, ARRIVAL_DAY = "event_day", "arrival_day"
#: The name that Spark gives to the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _replace_partitions(df: DataFrame, path: str, *partition: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, *partition: str) -> None:
    """Replace the partitions that ``df`` has rows of.

    Rows are first brought together by partition, so each gets few files;
    adaptive execution splits the rows of a large one over several tasks.
    """
    _replace_partitions(df.hint("rebalance", *[F.col(c) for c in partition]), path, *partition)


def arrival_days(lines: DataFrame) -> list[dt.date]:
    """The calendar days on which files arrived, in order (one per run); files
    without an arrival time are a run of their own, the first."""
    rows = lines.select(F.to_date("arrived_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows]


def stage_files(lines: DataFrame, fields: list[tuple[str, str]], staging_path: str) -> None:
    """Parse export files and write their distinct clean records to the staging table,
    partitioned by event day and arrival day. Staging the same files again
    replaces their partitions, so it never duplicates records."""
    typed = exports.records(exports.parse_lines(lines, fields), fields)
    days = typed.select(*[n for n, _ in fields], F.to_date("arrived_at").alias(ARRIVAL_DAY))
    staged = cleaning.clean(days, CONSTANT_COLUMNS).select(*CLEAN_COLUMNS, F.col("date").alias(EVENT_DAY), ARRIVAL_DAY)
    _overwrite_partitions(staged, staging_path, EVENT_DAY, ARRIVAL_DAY)


def _clean_fields(fields: list[tuple[str, str]]) -> list[tuple[str, str]]:
    types = dict(fields, date="date")
    return [(c, types[c]) for c in CLEAN_COLUMNS]


def _read_staging(spark: SparkSession, fields: list[tuple[str, str]], staging_path: str, *folders: str) -> DataFrame:
    """The staged records under the given folders; no other folder is listed."""
    schema = struct_type(_clean_fields(fields)).add(EVENT_DAY, "date").add(ARRIVAL_DAY, "date")
    paths = [os.path.join(staging_path, f) for f in folders]
    return spark.read.schema(schema).option("basePath", staging_path).parquet(*paths)


def touched_days(
    spark: SparkSession, fields: list[tuple[str, str]], day: dt.date | None, staging_path: str
) -> list[dt.date | None]:
    """The event days of the records staged for arrival day ``day``: a few, however many are staged."""
    try:
        staged = _read_staging(spark, fields, staging_path, f"{EVENT_DAY}=*/{ARRIVAL_DAY}={day or NO_DAY}")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return []
    return [r[0] for r in staged.select(EVENT_DAY).distinct().collect()]


def distinct_staged(staged: DataFrame) -> DataFrame:
    """The distinct records of all arrival days, of which each has no copies of its own.

    Records of an event day's largest arrival are kept as they are. Of the others
    those are added that equal none of them; only records with the hash of another
    one are compared in full. The arrivals are told apart by their days, which are
    few, so each part reads only its own folders.
    """
    sizes = staged.groupBy(EVENT_DAY, ARRIVAL_DAY).count().collect()
    largest = {r[EVENT_DAY]: r[ARRIVAL_DAY] for r in sorted(sizes, key=lambda r: r["count"])}
    is_largest = F.lit(False)
    for day, arrival in largest.items():
        is_largest |= F.col(EVENT_DAY).eqNullSafe(F.lit(day)) & F.col(ARRIVAL_DAY).eqNullSafe(F.lit(arrival))
    kept = staged.where(is_largest).select(*CLEAN_COLUMNS)
    if len(sizes) == len(largest):
        return kept
    others = staged.where(~is_largest).select(*CLEAN_COLUMNS)
    keys = others.select(F.xxhash64(*CLEAN_COLUMNS).alias("_key")).distinct()
    met = kept.join(F.broadcast(keys), F.xxhash64(*CLEAN_COLUMNS) == F.col("_key"), "left_semi")
    return kept.unionByName(others.subtract(met).hint("rebalance", F.col("date")))


def rebuild_days(
    spark: SparkSession,
    fields: list[tuple[str, str]],
    days: list[dt.date | None],
    staging_path: str,
    clean_path: str,
) -> None:
    """Rebuild the clean records of the given event days from all staged
    files, and replace exactly those day partitions of the clean table. Only
    the folders of those days are listed and read, however many others there are."""
    if not days:
        return
    so_far = _read_staging(spark, fields, staging_path, *[f"{EVENT_DAY}={d or NO_DAY}" for d in days])
    _replace_partitions(distinct_staged(so_far), clean_path, "date")


def run_day(
    lines: DataFrame,
    fields: list[tuple[str, str]],
    day: dt.date | None,
    staging_path: str,
    clean_path: str,
) -> list[dt.date | None]:
    """Process the files that arrived on ``day`` as they come in: stage them,
    then rebuild the days they touch from everything staged. Returns the
    rebuilt days."""
    start, end = F.lit(day).cast("timestamp_ntz"), F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    arrived = F.col("arrived_at")
    new_lines = lines.filter(arrived.isNull() if day is None else (arrived >= start) & (arrived < end))
    spark = lines.sparkSession
    # Parsing needs them twice, as headers and as data; all lines are searched for them only once.
    new_lines = new_lines.persist(StorageLevel.DISK_ONLY)
    try:
        stage_files(new_lines, fields, staging_path)
    finally:
        new_lines.unpersist()
    touched = touched_days(spark, fields, day, staging_path)
    rebuild_days(spark, fields, touched, staging_path, clean_path)
    return touched


def read_clean_table(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read the day-partitioned clean table with its columns in record order."""
    schema = struct_type(_clean_fields(DECLARED_FIELDS))
    return spark.read.schema(schema).parquet(clean_path).select(*CLEAN_COLUMNS)


def maintain_clean_table(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Run every arrival day in order against a new clean table under
    ``out_dir``; no file is parsed before its run. Returns the clean table's
    path."""
    lines = read_export_lines(spark, tables_dir)
    fields = export_jobs.declared(spark, tables_dir)
    staging_path = os.path.join(out_dir, "staging")
    clean_path = os.path.join(out_dir, "clean")
    for day in arrival_days(lines):
        run_day(lines, fields, day, staging_path, clean_path)
    return clean_path


def clean_table_day_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-partitioned clean table after every arrival day has run."""
    path = maintain_clean_table(spark, tables_dir, new_run_dir(spark, "clean_table_day_overwrite"))
    return read_clean_table(spark, path)
