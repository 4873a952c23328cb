"""Jobs over delivery export files (table ``ad_export_lines``) and the
declared schema (table ``declared_fields``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adlytics.columns import CLEAN_COLUMNS, CONSTANT_COLUMNS
from adlytics.functions.dates import strict_day
from adlytics.operators import cleaning, files
from adlytics.sources import exports, inference
from adlytics.sources.tables import (
    declared_field_list,
    read_declared_fields,
    read_export_lines,
)
from adlytics.storage import new_run_dir, write_tables


def declared(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    """The declared ``(name, type)`` fields of the records, in file order."""
    return declared_field_list(read_declared_fields(spark, tables_dir))


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored export line, classified and parsed by the declared schema."""
    return exports.parse_lines(read_export_lines(spark, tables_dir), declared(spark, tables_dir))


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of all valid export lines, with ``arrived_at``."""
    fields = declared(spark, tables_dir)
    return exports.records(exports.parse_lines(read_export_lines(spark, tables_dir), fields), fields)


def clean_export_records_of(records: DataFrame) -> DataFrame:
    """Clean typed export records: bookkeeping and constant columns dropped,
    time cut to the day, each distinct record once."""
    bookkeeping = ("file_name", "line_no", "arrived_at")
    data = records.select(*[c for c in records.columns if c not in bookkeeping])
    return cleaning.clean(data, CONSTANT_COLUMNS).select(*CLEAN_COLUMNS)


def write_export_load(
    spark: SparkSession, tables_dir: str, out_dir: str, conformance: bool = False
) -> DataFrame:
    """Parse the export files once and return their typed records.

    The parsed data lines are written to ``out_dir/parsed_lines``, one
    partition for the valid and one for the rejected ones. The records are
    read from the first; the second, a small share of all lines, is also
    written as ``out_dir/export_quarantine``. With ``conformance``, the types
    of all values are observed during the same write, and the schema
    conformance report and its overall status are written as well.
    """
    fields = declared(spark, tables_dir)
    names = [n for n, _ in fields]
    lines = read_export_lines(spark, tables_dir)
    parsed = exports.parse_lines(lines, fields)
    observed = Observation()
    if conformance:
        is_data = F.col("kind").isin(exports.VALID, exports.REJECTED)
        full = is_data & (F.col("n_fields") == F.lit(len(fields)))
        parsed = parsed.select("*", *inference.type_codes(names, full))
        parsed = parsed.observe(observed, *inference.code_ranges(names))
    is_rejected = F.col("kind") == exports.REJECTED
    data = parsed.filter(F.col("kind").isin(exports.VALID, exports.REJECTED)).select(
        "file_name", "line_no", *names, "arrived_at",
        F.when(is_rejected, F.col("line")).alias("line"), "reason", "column_name", "kind",
    )
    path = os.path.join(out_dir, "parsed_lines")
    data.write.mode("overwrite").partitionBy("kind").parquet(path)
    written = spark.read.schema(data.schema).parquet(path)

    outputs = [(exports.rejects(written), os.path.join(out_dir, "export_quarantine"))]
    if conformance:
        ranges = spark.range(1).select(*[F.lit(v).cast("int").alias(k) for k, v in observed.get.items()])
        types = inference.types_of_ranges(ranges, names)
        report = inference.conformance_of_types(types, lines, read_declared_fields(spark, tables_dir), fields)
        outputs.append((report, os.path.join(out_dir, "schema_conformance")))
        outputs.append((inference.conformance_status(report), os.path.join(out_dir, "conformance_status")))
    write_tables(outputs)
    return exports.records(written, fields)


def export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the well-formed export lines, written as a table next
    to the quarantine of rejected lines, and read back."""
    return write_export_load(spark, tables_dir, new_run_dir(spark, "export_load")).drop("arrived_at")


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export data line the loader rejects, with the reason and the
    first offending column in header order."""
    return exports.rejects(parsed_lines(spark, tables_dir))


def normalize_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date text of every full-width export data line and its calendar
    day under the fixed pattern ``yyyy-MM-dd HH:mm:ss`` (NULL otherwise)."""
    fields = declared(spark, tables_dir)
    data = exports.data_lines(read_export_lines(spark, tables_dir), [f for f in fields if f[0] == "date"])
    full = data.filter(F.col("n_fields") == F.lit(len(fields)))
    return full.select(
        "file_name",
        "line_no",
        F.col("_raw_date").alias("date_text"),
        strict_day(F.col("_raw_date")).alias("date"),
    )


def write_schema_conformance(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the conformance report under ``out_dir``, and whether the check
    passed or failed as ``conformance_status``; returns the report's path."""
    path = os.path.join(out_dir, "schema_conformance")
    report = inference.schema_conformance(
        read_export_lines(spark, tables_dir),
        read_declared_fields(spark, tables_dir),
        declared(spark, tables_dir),
    )
    report.write.mode("overwrite").parquet(path)
    status = inference.conformance_status(spark.read.parquet(path))
    status.write.mode("overwrite").parquet(os.path.join(out_dir, "conformance_status"))
    return path


def schema_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred against declared type of every field, with misplaced files."""
    return spark.read.parquet(write_schema_conformance(spark, tables_dir, new_run_dir(spark, "schema_conformance")))


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export data lines read with the header's names and inferred types."""
    return inference.read_inferred(read_export_lines(spark, tables_dir), declared(spark, tables_dir))


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: line counts, valid and rejected lines, arrival and the
    span of event days it carries."""
    return files.file_audit(parsed_lines(spark, tables_dir))


def late_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: exported records, those arriving over 24 hours after the
    day ended, and the longest delay."""
    return files.late_rows_by_day(export_records(spark, tables_dir))


def late_file_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, how its impressions and revenue changed with each arrival
    day's late files."""
    return files.late_file_revisions(export_records(spark, tables_dir))


# Files whose whole text, lines in order, equals another file's text; the
# earliest arrival (then the smaller name) is the original.
DUPLICATE_EXPORT_FILES_SQL = """
WITH content AS (
  SELECT file_name, max(arrived_at) AS arrived_at,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM ad_export_lines GROUP BY file_name
), groups AS (
  SELECT body, count(*) AS copies, first(file_name ORDER BY arrived_at, file_name) AS original_file
  FROM content GROUP BY body HAVING count(*) >= 2
)
SELECT c.file_name, g.original_file, g.copies FROM content c JOIN groups g USING (body)
"""


def duplicate_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files delivered more than once with identical content."""
    return files.duplicate_files(read_export_lines(spark, tables_dir))


def write_clean_export_records(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the clean export records as a table under ``out_dir``."""
    path = os.path.join(out_dir, "clean")
    clean_export_records_of(export_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return path


def clean_export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct clean record of the export files once, written as a
    table and read back."""
    path = write_clean_export_records(spark, tables_dir, new_run_dir(spark, "clean_export_records"))
    return spark.read.parquet(path)
