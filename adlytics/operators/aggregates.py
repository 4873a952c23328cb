"""Grouped totals, means, shares of a total, rollups and top-k reports.

A NULL key forms its own group; sums and means skip NULL values and give
NULL for a group without any value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.functions.numbers import percent_share, safe_ratio


def total_by(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Sum of ``measure`` per group of ``keys``, as column ``name``."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(name))


def mean_by(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Plain mean of the non-null ``measure`` values per group of ``keys``."""
    return df.groupBy(*keys).agg(F.avg(measure).alias(name))


def grand_total(df: DataFrame, measure: str) -> Column:
    """The sum of ``measure`` over all rows of ``df``, as a scalar subquery.

    Spark runs the subquery once and uses its value as a constant, so a
    share of the total needs neither a join nor a single-partition window,
    however many groups there are.
    """
    return df.agg(F.sum(measure)).scalar()


def with_share_of_total(
    grouped: DataFrame, amount: str, name: str, digits: int = 4
) -> DataFrame:
    """Add ``name``: each row's ``amount`` as a percentage of the sum of
    ``amount`` over all rows, rounded half up to ``digits`` places."""
    return grouped.withColumn(
        name, percent_share(F.col(amount), grand_total(grouped, amount), digits)
    )


def with_share_within(
    grouped: DataFrame, partition: Sequence[str], amount: str, name: str, digits: int = 4
) -> DataFrame:
    """Add ``name``: each row's ``amount`` as a percentage of the sum over the
    rows with the same ``partition`` values (NULL being one value)."""
    total = F.sum(amount).over(Window.partitionBy(*partition))
    return grouped.withColumn(name, percent_share(F.col(amount), total, digits))


def share_of_total(
    df: DataFrame, keys: Sequence[str], measure: str, amount: str, share: str, digits: int = 4
) -> DataFrame:
    """Sum of ``measure`` per group and its rounded percentage of the total.
    Shares are not adjusted to add up to 100."""
    return with_share_of_total(total_by(df, keys, measure, amount), amount, share, digits)


def rollup_totals(
    df: DataFrame, keys: Sequence[str], measure: str, name: str, levels: Sequence[str]
) -> DataFrame:
    """Totals per group of ``keys`` with subtotals for each prefix of the keys
    and a grand total, labelled by ``levels`` (finest first, grand total last).

    A NULL id in the data is told apart from a subtotal by the level label.
    """
    n = len(keys)
    gid = F.col("_gid")
    label = F.lit(levels[-1])
    for i in range(n - 1, -1, -1):
        # Grouping by the first i + 1 keys leaves the last n - i - 1 keys rolled up.
        label = F.when(gid == (1 << (n - i - 1)) - 1, F.lit(levels[n - 1 - i])).otherwise(label)
    groups = df.groupBy(*keys).agg(F.sum(measure).alias(name))
    agg = [F.sum(name).alias(name), F.grouping_id(*keys).alias("_gid")]
    subtotals = groups.rollup(*keys).agg(*agg).filter(gid < (1 << n) - 1)
    # Taken by itself, the grand total has a row even when there are no groups.
    no_keys = [F.lit(None).cast(groups.schema[k].dataType).alias(k) for k in keys]
    total = groups.agg(F.sum(name).alias(name)).select(F.lit(levels[-1]).alias("level"), *no_keys, name)
    return subtotals.select(label.alias("level"), *keys, name).unionByName(total)


def breakdown(
    df: DataFrame,
    dimensions: Sequence[str],
    impressions: str,
    revenue: str,
) -> DataFrame:
    """Rows, impressions, revenue, mean revenue and revenue share for every
    value of every dimension column, in one pass over ``df``.

    Uses grouping sets, one per dimension; the share divides by the total of
    the dimension's own groups, which is the total of all rows.
    """
    dims = list(dimensions)
    gid = F.grouping_id(*dims)
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("int")
    for i, d in enumerate(dims):
        bit = (1 << len(dims)) - 1 - (1 << (len(dims) - 1 - i))
        name = F.when(F.col("_gid") == bit, F.lit(d)).otherwise(name)
        value = F.when(F.col("_gid") == bit, F.col(d).cast("int")).otherwise(value)
    grouped = df.groupingSets([[d] for d in dims], *dims).agg(
        gid.alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(impressions).alias("impressions"),
        F.sum(revenue).alias("revenue"),
        F.avg(revenue).alias("avg_revenue"),
    )
    labelled = grouped.select(
        name.alias("dimension"), value.alias("value"), "rows", "impressions", "revenue", "avg_revenue"
    )
    return with_share_within(labelled, ["dimension"], "revenue", "revenue_share")


def top_by(
    df: DataFrame, key: str, measure: str, name: str, n: int = 10
) -> DataFrame:
    """The ``n`` non-null ``key`` values with the highest sum of ``measure``,
    ties broken by the smaller key, ranked 1 to ``n``. Keys whose sum is NULL
    are left out.

    Planned as a top-``n`` sort over the groups, which keeps ``n`` rows per
    task before the final merge.
    """
    totals = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(measure).alias(name))
        .filter(F.col(name).isNotNull())
    )
    order = [F.col(name).desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, name
    )


def ratio(numerator: str, denominator: str, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale``; NULL on a NULL part or a zero divisor."""
    r = safe_ratio(F.col(numerator), F.col(denominator))
    return r if scale == 1.0 else r * F.lit(scale)


def conflicting_parents(df: DataFrame, child: str, parent: str) -> DataFrame:
    """Non-null ``child`` ids seen with more than one distinct non-null
    ``parent`` id, with the number of parents.

    Distinct pairs are found first (merged map-side), so a child with very
    many rows shuffles one row per parent and task.
    """
    pairs = (
        df.filter(F.col(child).isNotNull() & F.col(parent).isNotNull())
        .select(child, parent)
        .distinct()
    )
    return pairs.groupBy(child).agg(F.count(F.lit(1)).alias("parents")).filter(F.col("parents") > 1)
