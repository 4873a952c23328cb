"""Readers for the Parquet tables the reports work on.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``. Readers are lazy: columns and filters that a report
does not need are pruned and pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

AD_DELIVERY = "ad_delivery"
EXPORT_LINES = "ad_export_lines"
DECLARED_FIELDS = "declared_fields"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ad_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed delivery records: 17 columns, no key, duplicates possible."""
    return read_table(spark, tables_dir, AD_DELIVERY)


def read_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export-file text, one row per physical line:
    ``(file_name, arrived_at, line_no, line)``."""
    return read_table(spark, tables_dir, EXPORT_LINES)


def read_declared_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared record schema: ``(position, name, type, nullable)``."""
    return read_table(spark, tables_dir, DECLARED_FIELDS)


def declared_field_list(declared: DataFrame) -> list[tuple[str, str]]:
    """The declared ``(name, type)`` pairs in position order.

    The schema has one row per record column, so it is read to the driver
    to build column expressions; its size does not grow with the data.
    """
    rows = declared.orderBy("position").select("name", "type").collect()
    return [(r["name"], r["type"]) for r in rows]
