"""adlytics: advertising-delivery analytics as lazy Spark DataFrame jobs.

The package is layered:

* ``adlytics.functions``  - column expressions (calendar days, weekday names,
  strict text parsing, safe ratios and shares).
* ``adlytics.sources``    - readers for the delivery tables, CSV files and the
  raw text of delivery export files.
* ``adlytics.operators``  - ``DataFrame -> DataFrame`` building blocks:
  cleaning, profiling, grouped totals, time series, sketches, file checks.
* ``adlytics.plans``      - named reports over a folder of tables, each a
  function ``(spark, tables_dir) -> DataFrame``, plus the whole reporting job.
* ``adlytics.streaming``  - Structured Streaming ingestion of export files.

Operators never collect, print or create sessions; only writers and the
reporting job start Spark jobs.
"""

__version__ = "0.1.0"
