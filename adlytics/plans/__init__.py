"""Named reports: functions ``(spark, tables_dir) -> DataFrame`` that read the
tables they need from ``tables_dir`` and compose operators.

Where a report's result can be stated in SQL, the SQL sits beside it as a
constant ending in ``_SQL``. It is written for DuckDB over views named after
the tables and is used by the tests as an independent statement of the
result.
"""
