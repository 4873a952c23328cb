"""Approximate aggregates for keys with very many values or rows.

All are mergeable sketches (HyperLogLog++, quantile summaries), so a hot
key is summarised map-side and only sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    quantiles: dict[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: the count of non-null ``measure`` values and approximate
    quantiles (``quantiles`` maps output name to fraction). Each estimate is
    one of the group's values, with rank error at most ``1 / accuracy`` of
    the count; all are NULL when the group has no values."""
    names = list(quantiles)
    arr = F.percentile_approx(measure, [quantiles[n] for n in names], accuracy)
    out = df.groupBy(*keys).agg(F.count(measure).alias("values_count"), arr.alias("_q"))
    return out.select(
        *keys, "values_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, name: str, rsd: float = 0.01
) -> DataFrame:
    """Per group: the exact row count and an estimate of the number of
    distinct non-null ``column`` values (0 when there are none)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(column, rsd).alias(name)
    )


#: The logarithm of a sketch's size; its standard error is below 1 percent.
SKETCH_SIZE = 14


def daily_value_sketches(rows: DataFrame, key: str, column: str) -> DataFrame:
    """A sketch of the distinct values of ``column`` per ``key`` and date.

    Sketches of several days merge into one of all their values, so any range
    of dates is answered without the rows. Rows without a date are left out."""
    dated = rows.filter(F.col("date").isNotNull())
    return dated.groupBy(key, "date").agg(F.hll_sketch_agg(column, SKETCH_SIZE).alias("sketch"))


def distinct_values(sketches: DataFrame, *keys: str, name: str = "approx_values") -> DataFrame:
    """Estimated distinct values of all sketches of a group; values seen on several days count once."""
    return sketches.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name))
