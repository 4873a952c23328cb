"""Readers: delivery tables, CSV files and raw export-file lines."""

from adlytics.sources.csv import read_csv
from adlytics.sources.tables import (
    read_ad_delivery,
    read_declared_fields,
    read_export_lines,
    read_table,
)

__all__ = [
    "read_csv",
    "read_ad_delivery",
    "read_declared_fields",
    "read_export_lines",
    "read_table",
]
