"""CSV files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Read CSV files whose first line names the columns.

    Without ``schema`` the column types are inferred from the data, which
    costs one extra pass over the files. With a schema the files are read in
    one pass and the header is checked against the schema's names, so a file
    whose columns are reordered fails instead of binding values to the wrong
    columns.
    """
    reader = spark.read.option("header", True).options(
        timestampFormat=timestamp_format, timestampNTZFormat=timestamp_format
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)
