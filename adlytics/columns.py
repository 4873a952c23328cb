"""Column names and the declared schema of delivery records."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 fields of a delivery record, in file order, with their declared types.
DECLARED_FIELDS: tuple[tuple[str, str], ...] = (
    ("date", "timestamp"),
    ("site_id", "integer"),
    ("ad_type_id", "integer"),
    ("geo_id", "integer"),
    ("device_category_id", "integer"),
    ("advertiser_id", "integer"),
    ("order_id", "integer"),
    ("line_item_type_id", "integer"),
    ("os_id", "integer"),
    ("integration_type_id", "integer"),
    ("monetization_channel_id", "integer"),
    ("ad_unit_id", "integer"),
    ("total_impressions", "integer"),
    ("total_revenue", "double"),
    ("viewable_impressions", "integer"),
    ("measurable_impressions", "integer"),
    ("revenue_share_percent", "integer"),
)

AD_COLUMNS: tuple[str, ...] = tuple(name for name, _ in DECLARED_FIELDS)

# Columns that hold one value throughout and carry no information.
CONSTANT_COLUMNS: tuple[str, ...] = ("integration_type_id", "revenue_share_percent")

CLEAN_COLUMNS: tuple[str, ...] = tuple(c for c in AD_COLUMNS if c not in CONSTANT_COLUMNS)

# Identifier columns of a clean record (every column that names a thing).
ID_COLUMNS: tuple[str, ...] = (
    "site_id",
    "ad_type_id",
    "geo_id",
    "device_category_id",
    "advertiser_id",
    "order_id",
    "line_item_type_id",
    "os_id",
    "monetization_channel_id",
    "ad_unit_id",
)

DATE = "date"
IMPRESSIONS = "total_impressions"
REVENUE = "total_revenue"
VIEWABLE = "viewable_impressions"
MEASURABLE = "measurable_impressions"

# Declared type names mapped to Spark types. Record timestamps are wall-clock
# times without a zone, so they load as TIMESTAMP_NTZ.
SPARK_TYPES: dict[str, T.DataType] = {
    "timestamp": T.TimestampNTZType(),
    "integer": T.IntegerType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
}


def struct_type(fields=DECLARED_FIELDS) -> T.StructType:
    """A nullable ``StructType`` for ``(name, declared_type)`` pairs."""
    return T.StructType([T.StructField(n, SPARK_TYPES[t], True) for n, t in fields])


AD_SCHEMA: T.StructType = struct_type()
