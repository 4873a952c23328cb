"""Jobs that look after arriving export files: mend what was rejected, and
notice when the records change."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.columns import AD_COLUMNS, DECLARED_FIELDS, ID_COLUMNS, IMPRESSIONS, MEASURABLE, REVENUE, VIEWABLE
from adlytics.operators.drift import arrival_drift
from adlytics.plans import exports
from adlytics.plans.exports_sql import DATA_LINES_SQL, RECORDS_WITH_ARRIVAL_SQL, SQL_TYPES, check_sql
from adlytics.sources import recovery
from adlytics.sources.exports import REJECTED
from adlytics.storage import new_run_dir, write_tables

MEASURES = (IMPRESSIONS, REVENUE, VIEWABLE, MEASURABLE)


def write_recovered_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Mend the rejected export lines and return the records recovered.

    The lines are parsed once and written to ``out_dir/lines``. From there, the
    clean table of valid and recovered records is written as ``out_dir/clean``,
    and the lines that stay rejected, as they came, as ``out_dir/export_quarantine``.
    """
    names = [n for n, _ in exports.declared(spark, tables_dir)]
    lines = recovery.mend_lines(exports.parsed_lines(spark, tables_dir), exports.declared(spark, tables_dir))
    path = os.path.join(out_dir, "lines")
    lines.write.mode("overwrite").partitionBy("state").parquet(path)
    written = spark.read.schema(lines.schema).parquet(path)
    records = written.where(F.col("state") != REJECTED).select("file_name", "line_no", "arrived_at", *names)
    rejected = written.where(F.col("state") == REJECTED)
    write_tables([
        (exports.clean_export_records_of(records), os.path.join(out_dir, "clean")),
        (rejected.select("file_name", "line_no", "line", "reason", "column_name"), os.path.join(out_dir, "export_quarantine")),
    ])
    recovered = written.where(F.col("state") == recovery.RECOVERED)
    return recovered.select("file_name", "line_no", *names, "mended_columns")


def recovered_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of rejected export lines whose meaning is plain, with the names of their mended fields."""
    return write_recovered_lines(spark, tables_dir, new_run_dir(spark, "recovered_export_lines"))


def arriving_data_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each arrival day's export records differ from all earlier ones, column by column."""
    return arrival_drift(exports.export_records(spark, tables_dir), ID_COLUMNS, MEASURES)


def _mended_sql(name: str, kind: str) -> str:
    text = f"trim(v_{name}, ' ' || chr(9))"
    if kind == "integer":
        mended = f"regexp_replace({text}, '^([+-]?[0-9]+)[.]0+$', '\\1')"
    elif kind == "timestamp":
        parts = "'^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})[ T]([0-9]{1,2})(:[0-9]{2}:[0-9]{2}([.][0-9]+)?)Z?$'"
        year, month, day, hour, rest = (f"regexp_extract({text}, {parts}, {i})" for i in range(1, 6))
        mended = (
            f"CASE WHEN regexp_matches({text}, {parts}) THEN {year} || '-' || lpad({month}, 2, '0') || '-' ||"
            f" lpad({day}, 2, '0') || ' ' || lpad({hour}, 2, '0') || {rest} ELSE {text} END"
        )
    else:
        mended = text
    return (
        f"CASE WHEN ok_{name} THEN v_{name} WHEN lower({text}) IN ('', 'null', 'n/a', '#n/a', 'nan', '-') THEN ''"
        f" ELSE {mended} END AS m_{name}"
    )


# Rejected lines of full width, each faulty field mended; lines with a field
# that still doesn't parse are left out.
RECOVERED_EXPORT_LINES_SQL = (
    DATA_LINES_SQL.rstrip()
    + ", mended AS (\n  SELECT *, "
    + ",\n         ".join(_mended_sql(n, t) for n, t in DECLARED_FIELDS)
    + f"\n  FROM parsed WHERE NOT valid AND n_fields = {len(DECLARED_FIELDS)}\n)\nSELECT file_name, line_no,\n       "
    + ",\n       ".join(f"CASE WHEN m_{n} <> '' THEN TRY_CAST(m_{n} AS {SQL_TYPES[t]}) END AS {n}" for n, t in DECLARED_FIELDS)
    + ",\n       concat_ws(',', "
    + ", ".join(f"CASE WHEN NOT ok_{n} THEN '{n}' END" for n in AD_COLUMNS)
    + ") AS mended_columns\nFROM mended WHERE "
    + "\n  AND ".join(f"(m_{n} IS NULL OR m_{n} = '' OR {check_sql(f'm_{n}', t)})" for n, t in DECLARED_FIELDS)
)

# Every value of a column on every arrival day, with its count on the day and
# on all earlier days, and the running sums of both.
ARRIVING_DATA_DRIFT_SQL = (
    RECORDS_WITH_ARRIVAL_SQL.rstrip()
    + ", pairs AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT CAST(arrived_at AS DATE) AS arrival_day, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM records"
        for c in (*ID_COLUMNS, *MEASURES)
    )
    + f"""
), counts AS (
  SELECT arrival_day, column_name, value, count(*) AS n FROM pairs GROUP BY ALL
), grid AS (
  SELECT d.arrival_day, v.column_name, v.value, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT arrival_day FROM counts) d CROSS JOIN (SELECT DISTINCT column_name, value FROM counts) v
  LEFT JOIN counts c ON c.arrival_day = d.arrival_day AND c.column_name = v.column_name AND c.value IS NOT DISTINCT FROM v.value
), sides AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY column_name, value ORDER BY arrival_day
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS e
  FROM grid
), sums AS (
  SELECT *, sum(n) OVER day AS ns, sum(e) OVER day AS es,
         sum(n) FILTER (WHERE value IS NOT NULL) OVER day AS nv, sum(e) FILTER (WHERE value IS NOT NULL) OVER day AS ev,
         sum(n) FILTER (WHERE value IS NOT NULL) OVER upto AS nu, sum(e) FILTER (WHERE value IS NOT NULL) OVER upto AS eu
  FROM sides
  WINDOW day AS (PARTITION BY arrival_day, column_name),
         upto AS (PARTITION BY arrival_day, column_name ORDER BY value NULLS FIRST)
)
SELECT arrival_day, column_name, CAST(max(ns) AS BIGINT) AS records,
       1 - coalesce(max(nv), 0) / max(ns) AS null_share, 1 - coalesce(max(ev), 0) / max(es) AS earlier_null_share,
       CASE WHEN column_name IN ({", ".join(f"'{c}'" for c in MEASURES)})
            THEN CASE WHEN max(nv) > 0 AND max(ev) > 0
                      THEN max(abs(nu / nv - eu / ev)) FILTER (WHERE value IS NOT NULL) END
            ELSE sum(abs(n / ns - e / es)) / 2 END AS shift
FROM sums WHERE es > 0 GROUP BY arrival_day, column_name
"""
)
