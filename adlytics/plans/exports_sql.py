"""SQL statements, for DuckDB, of what the export-file jobs return.

They restate the export rules independently of the Spark parser: one
carriage return dropped from every line and a byte-order mark from line 1,
line 1 the header, blank and header lines skipped, comma splitting, and the
strict type rules. The per-column parts are generated from the declared
fields.
"""

from __future__ import annotations

from adlytics.columns import AD_COLUMNS, CLEAN_COLUMNS, DECLARED_FIELDS

_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TS = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_DAY_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

SQL_TYPES = {"integer": "INTEGER", "double": "DOUBLE", "timestamp": "TIMESTAMP"}


def check_sql(v: str, t: str) -> str:
    if t == "integer":
        return f"(regexp_full_match({v}, '{_INT}') AND TRY_CAST({v} AS INTEGER) IS NOT NULL)"
    if t == "double":
        return f"(regexp_full_match({v}, '{_DEC}') AND isfinite(TRY_CAST({v} AS DOUBLE)))"
    return f"(regexp_full_match({v}, '{_TS}') AND TRY_CAST({v} AS TIMESTAMP) IS NOT NULL)"


def _ok(n: str, t: str) -> str:
    v = f"v_{n}"
    return f"({v} IS NULL OR {v} = '' OR {check_sql(v, t)})"


# Every data line (neither blank nor a header), with its fields by header name.
DATA_LINES_SQL = (
    """
WITH cut AS (
  SELECT file_name, arrived_at, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t0
  FROM ad_export_lines
), texts AS (
  SELECT *, CASE WHEN line_no = 1 AND starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS text
  FROM cut
), headers AS (
  SELECT file_name, text AS header, string_split(text, ',') AS names FROM texts WHERE line_no = 1
), data AS (
  SELECT x.file_name, x.arrived_at, x.line_no, x.line, h.names, string_split(x.text, ',') AS parts
  FROM texts x JOIN headers h USING (file_name)
  WHERE x.line_no > 1 AND x.text <> '' AND x.text <> h.header
), fields AS (
  SELECT file_name, arrived_at, line_no, line, names, len(parts) AS n_fields,
"""
    + ",\n".join(
        f"         CASE WHEN list_position(names, '{n}') > 0 THEN parts[list_position(names, '{n}')] END AS v_{n},"
        f" list_position(names, '{n}') AS p_{n}"
        for n in AD_COLUMNS
    )
    + """
  FROM data
), checked AS (
  SELECT *,
"""
    + ",\n".join(f"         {_ok(n, t)} AS ok_{n}" for n, t in DECLARED_FIELDS)
    + """
  FROM fields
), parsed AS (
  SELECT *, n_fields = """
    + str(len(DECLARED_FIELDS))
    + " AND "
    + " AND ".join(f"ok_{n}" for n in AD_COLUMNS)
    + """ AS valid,
         least("""
    + ", ".join(f"CASE WHEN NOT ok_{n} THEN p_{n} END" for n in AD_COLUMNS)
    + """) AS first_bad
  FROM checked
)
"""
)

_TYPED = ",\n       ".join(
    f"CASE WHEN v_{n} <> '' THEN CAST(v_{n} AS {SQL_TYPES[t]}) END AS {n}" for n, t in DECLARED_FIELDS
)

# Typed records of the valid lines.
EXPORT_LOAD_SQL = DATA_LINES_SQL + f"SELECT file_name, line_no,\n       {_TYPED}\nFROM parsed WHERE valid"

# Every rejected data line with its reason and first offending column.
EXPORT_QUARANTINE_SQL = DATA_LINES_SQL + f"""
SELECT file_name, line_no, line,
       CASE WHEN n_fields <> {len(DECLARED_FIELDS)} THEN 'field_count' ELSE 'bad_value' END AS reason,
       CASE WHEN n_fields = {len(DECLARED_FIELDS)} THEN names[first_bad] END AS column_name
FROM parsed WHERE NOT valid
"""

# The date text of every full-width data line and its strict calendar day.
NORMALIZE_DATE_TEXT_SQL = DATA_LINES_SQL + f"""
SELECT file_name, line_no, v_date AS date_text,
       CASE WHEN regexp_full_match(v_date, '{_DAY_TIME}')
            THEN CAST(TRY_CAST(v_date AS TIMESTAMP) AS DATE) END AS date
FROM parsed WHERE n_fields = {len(DECLARED_FIELDS)}
"""

RECORDS_WITH_ARRIVAL_SQL = DATA_LINES_SQL.rstrip() + f""", records AS (
  SELECT file_name, line_no, arrived_at,
       {_TYPED}
  FROM parsed WHERE valid
)
"""

# Per event day: records, records later than 24 hours after the day ended,
# and the longest delay in hours.
LATE_ROWS_BY_DAY_SQL = RECORDS_WITH_ARRIVAL_SQL + """
SELECT event_day, count(*) AS rows, count(*) FILTER (WHERE delay > 24) AS late_rows,
       max(delay) AS max_delay_hours
FROM (SELECT CAST(date AS DATE) AS event_day,
             (epoch_us(arrived_at) - epoch_us(CAST(CAST(date AS DATE) + 1 AS TIMESTAMP))) / 3600000000.0
               AS delay
      FROM records WHERE date IS NOT NULL)
GROUP BY event_day
"""

# Each distinct clean record of the export files once.
CLEAN_EXPORT_RECORDS_SQL = RECORDS_WITH_ARRIVAL_SQL + "SELECT DISTINCT " + ", ".join(
    "CAST(date AS DATE) AS date" if c == "date" else c for c in CLEAN_COLUMNS
) + " FROM records"

_CLEAN_SELECT = ", ".join("CAST(date AS DATE) AS date" if c == "date" else c for c in CLEAN_COLUMNS)

# Per event day and arrival day of late records: the totals of the distinct
# records that had arrived before, and what the late ones added.
LATE_FILE_REVISIONS_SQL = RECORDS_WITH_ARRIVAL_SQL.rstrip() + f""", clean AS (
  SELECT {_CLEAN_SELECT}, arrived_at FROM records WHERE date IS NOT NULL
), firsts AS (
  SELECT * EXCLUDE (arrived_at), min(arrived_at) AS first_at FROM clean GROUP BY ALL
), late_days AS (
  SELECT date AS event_day, CAST(arrived_at AS DATE) AS arrival_day, count(*) AS late_records
  FROM clean WHERE arrived_at > CAST(date + 2 AS TIMESTAMP) GROUP BY ALL
), joined AS (
  SELECT d.*, f.total_impressions AS i, f.total_revenue AS r,
         first_at > CAST(event_day + 2 AS TIMESTAMP) AND CAST(first_at AS DATE) = arrival_day AS is_new,
         first_at <= CAST(event_day + 2 AS TIMESTAMP) OR CAST(first_at AS DATE) < arrival_day AS is_before
  FROM late_days d JOIN firsts f ON f.date = d.event_day
)
SELECT event_day, arrival_day, late_records, count(*) FILTER (WHERE is_new) AS new_records,
       CAST(coalesce(sum(i) FILTER (WHERE is_before), 0) AS BIGINT) AS impressions_before,
       CAST(coalesce(sum(i) FILTER (WHERE is_new), 0) AS BIGINT) AS impressions_change,
       coalesce(sum(r) FILTER (WHERE is_before), 0) AS revenue_before,
       coalesce(sum(r) FILTER (WHERE is_new), 0) AS revenue_change
FROM joined GROUP BY event_day, arrival_day, late_records
"""

# Daily totals of the distinct clean export records (NULL dates left out).
DAILY_TOTALS_SQL = RECORDS_WITH_ARRIVAL_SQL + f"""
SELECT date, CAST(sum(total_impressions) AS BIGINT) AS daily_impressions,
       sum(total_revenue) AS daily_revenue
FROM (SELECT DISTINCT {_CLEAN_SELECT} FROM records) WHERE date IS NOT NULL GROUP BY date
"""

# Daily totals of records that arrived within 48 hours after their day
# ended, with the later ones counted (repeats included).
WATERMARKED_DAILY_TOTALS_SQL = RECORDS_WITH_ARRIVAL_SQL.rstrip() + f""", flagged AS (
  SELECT *, arrived_at > CAST(CAST(date AS DATE) + 1 AS TIMESTAMP) + INTERVAL 48 HOUR AS late
  FROM records WHERE date IS NOT NULL
), kept AS (
  SELECT date, CAST(sum(total_impressions) AS BIGINT) AS daily_impressions,
         sum(total_revenue) AS daily_revenue
  FROM (SELECT DISTINCT {_CLEAN_SELECT} FROM flagged WHERE NOT late) GROUP BY date
), dropped AS (
  SELECT CAST(date AS DATE) AS date, count(*) AS dropped_rows FROM flagged WHERE late GROUP BY 1
)
SELECT coalesce(k.date, d.date) AS date, k.daily_impressions, k.daily_revenue,
       coalesce(d.dropped_rows, 0) AS dropped_rows
FROM kept k FULL JOIN dropped d ON k.date = d.date
"""

# Clean export records as a subquery (records with their day, each distinct
# clean record once), for statements built on them.
CLEAN_EXPORT_SUBQUERY_SQL = RECORDS_WITH_ARRIVAL_SQL + f"SELECT DISTINCT {_CLEAN_SELECT} FROM records"

# Per export file: arrival, delivery day, stored, data, valid and rejected
# lines, and the span of event days of its valid records.
EXPORT_FILE_AUDIT_SQL = DATA_LINES_SQL + """
SELECT f.file_name, f.arrived_at,
       TRY_CAST(regexp_extract(f.file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS delivery_day,
       f.lines, coalesce(p.data_lines, 0) AS data_lines, coalesce(p.valid_lines, 0) AS valid_lines,
       coalesce(p.data_lines, 0) - coalesce(p.valid_lines, 0) AS rejected_lines,
       p.first_event_day, p.last_event_day
FROM (SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines FROM texts GROUP BY file_name) f
LEFT JOIN (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE valid) AS valid_lines,
         min(CASE WHEN valid THEN CAST(TRY_CAST(v_date AS TIMESTAMP) AS DATE) END) AS first_event_day,
         max(CASE WHEN valid THEN CAST(TRY_CAST(v_date AS TIMESTAMP) AS DATE) END) AS last_event_day
  FROM parsed GROUP BY file_name
) p USING (file_name)
"""


def _type_code(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL OR {v} = '' THEN NULL "
        f"WHEN {check_sql(v, 'integer')} THEN 0 "
        f"WHEN regexp_full_match({v}, '{_INT}') AND TRY_CAST({v} AS BIGINT) IS NOT NULL THEN 1 "
        f"WHEN {check_sql(v, 'double')} THEN 2 "
        f"WHEN {check_sql(v, 'timestamp')} THEN 3 ELSE 4 END"
    )


def _inferred(c: str) -> str:
    return (
        f"CASE WHEN max({c}) IS NULL THEN 'string' WHEN max({c}) = 0 THEN 'integer' "
        f"WHEN max({c}) = 1 THEN 'bigint' WHEN max({c}) = 2 THEN 'double' "
        f"WHEN min({c}) = 3 AND max({c}) = 3 THEN 'timestamp' ELSE 'string' END"
    )


# Per declared field: the type inferred from the full-width data lines (the
# narrowest numeric type every non-empty value fits, else timestamp, else
# string) and the files whose header puts the field elsewhere.
SCHEMA_CONFORMANCE_SQL = (
    DATA_LINES_SQL.rstrip()
    + """, codes AS (
  SELECT """
    + ", ".join(f"{_type_code(f'v_{n}')} AS c_{n}" for n in AD_COLUMNS)
    + f"""
  FROM parsed WHERE n_fields = {len(DECLARED_FIELDS)}
), inferred AS (
"""
    + "\nUNION ALL\n".join(
        f"  SELECT '{n}' AS name, {_inferred(f'c_{n}')} AS inferred_type FROM codes" for n in AD_COLUMNS
    )
    + """
)
SELECT d.position, d.name, d.type AS declared_type, i.inferred_type,
       i.inferred_type = d.type AS type_matches,
       (SELECT count(*) FROM headers h
        WHERE list_position(h.names, d.name) > 0 AND list_position(h.names, d.name) <> d.position)
         AS files_misordered
FROM declared_fields d JOIN inferred i USING (name)
"""
)
