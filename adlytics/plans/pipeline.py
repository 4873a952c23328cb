"""The whole reporting job: from delivery records to chart series.

Steps, each writing its result under one output folder:

1. (from export files) parse the files by the declared schema; write the
   typed records, the quarantine of rejected lines, and the schema
   conformance report with its overall status (a report, not a stop: rejected
   lines are already quarantined), all from one written parse;
2. preview and profile the raw records: a repeatable preview, summary
   statistics and exact distinct counts;
3. clean the records and write the clean table; profile it again;
4. add up the clean table once by each group that is reported, and write
   these totals;
5. from the totals, write the grouped reports, the daily time-series report
   and the five chart series, each with its title and mode to its own output.

Every later step reads the tables the earlier steps wrote, so the clean
table is computed once, lineage stays short and a lost executor only
repeats the step it was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlytics.columns import CONSTANT_COLUMNS
from adlytics.operators import cleaning, profiling
from adlytics.plans import delivery, exports, exports_sql, series
from adlytics.sources.tables import read_ad_delivery
from adlytics.storage import new_run_dir, write_tables


# The chart series of the whole job, in SQL: over the clean export records,
# and over the clean typed records.
AD_REPORT_RUN_SQL = series.charts_sql(exports_sql.CLEAN_EXPORT_SUBQUERY_SQL)
REPORT_PIPELINE_SQL = series.charts_sql(delivery.CLEAN_RECORDS_SQL)


def report_records(records: DataFrame, out_dir: str) -> str:
    """Profile, clean and report typed delivery records, writing every output
    under ``out_dir``. Returns the folder of chart series.

    Outputs that do not depend on each other are written concurrently: the
    raw profiles with the clean table, then its profile and the totals of its
    groups, then every report, from these totals.
    """
    spark = records.sparkSession
    clean_path = os.path.join(out_dir, "clean")
    write_tables(
        [
            (cleaning.clean(records, CONSTANT_COLUMNS), clean_path),
            (profiling.preview(records, 15), os.path.join(out_dir, "preview_rows")),
            (profiling.summary_stats(records), os.path.join(out_dir, "summary_raw")),
            (profiling.distinct_counts(records), os.path.join(out_dir, "distinct_counts")),
        ]
    )
    clean = spark.read.parquet(clean_path)
    series_dir = os.path.join(out_dir, "series")
    write_tables(
        [
            (profiling.summary_stats(clean), os.path.join(out_dir, "summary_clean")),
            (delivery.group_totals(clean), os.path.join(out_dir, "group_totals")),
        ]
    )
    by_group = read_by_group(spark, out_dir)
    write_tables(
        [
            (delivery.grouped_reports_of(clean, by_group), os.path.join(out_dir, "grouped_reports")),
            (delivery.time_series_report_of(by_group["day"]), os.path.join(out_dir, "time_series_report")),
            *series.series_outputs(clean, series_dir, by_group),
        ]
    )
    return series_dir


def read_by_group(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """One record per reported group, from the totals that
    :func:`report_records` wrote under ``out_dir``."""
    return delivery.records_by_group(spark.read.parquet(os.path.join(out_dir, "group_totals")))


def run_report(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Run the reporting job on the export files in ``tables_dir``, writing
    every output under ``out_dir``. Returns the folder of chart series."""
    records = exports.write_export_load(spark, tables_dir, out_dir, conformance=True)
    return report_records(records.drop("file_name", "line_no", "arrived_at"), out_dir)


def ad_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole job on the export files into a new output folder and
    return the five chart series read back as ``(chart, title, mode,
    position, x, y)``."""
    series_dir = run_report(spark, tables_dir, new_run_dir(spark, "ad_report_run"))
    return series.read_series(spark, series_dir)


def report_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reporting stage on the typed delivery records (``ad_delivery``)
    into a new output folder and return the chart series read back."""
    out_dir = new_run_dir(spark, "report_pipeline")
    return series.read_series(spark, report_records(read_ad_delivery(spark, tables_dir), out_dir))
