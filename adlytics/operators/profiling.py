"""Profiling: summary statistics, distinct counts, constant columns,
previews and record consistency checks.

Each profile is one aggregation over the table: all columns are measured in
the same pass and the one wide result row is turned into one row per column
with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlytics.columns import IMPRESSIONS, MEASURABLE, REVENUE, VIEWABLE


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _one_row_per_column(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.agg(F.array(*structs).alias("_stats")).select(F.inline("_stats"))


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-null count, mean, sample standard deviation, minimum and maximum of
    each numeric column, as doubles; one row per column.

    ``stddev`` is NULL with fewer than two values and all but the count are
    NULL when a column has no values.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("non_null_count"),
            F.avg(F.col(c).cast("double")).alias("mean"),
            F.stddev_samp(F.col(c).cast("double")).alias("stddev"),
            F.min(c).cast("double").alias("min"),
            F.max(c).cast("double").alias("max"),
        )
        for c in cols
    ]
    return _one_row_per_column(df, structs)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct values of each column, NULL counting as one
    more value when present; one row per column."""
    cols = list(columns) if columns is not None else df.columns
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.count_distinct(c) + F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0))).alias(
                "distinct_count"
            ),
        )
        for c in cols
    ]
    return _one_row_per_column(df, structs)


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of each column's distinct count in one pass, NULL
    counting as one more value when present.

    Each row is unpivoted into one ``(column, 64-bit hash)`` pair per column
    and grouped by column, so every column gets its own sketch (a single
    aggregate holding one large sketch per column compiles to an unwieldy
    buffer). Sketches are merged map-side, so only one sketch per column and
    task is shuffled. With the default ``rsd`` of 1% the estimate stays
    within a few percent of the exact count; a column with one value reports
    exactly 1.
    """
    cols = list(columns) if columns is not None else df.columns
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.xxhash64(F.col(c)).alias("_hash"),
                F.col(c).isNull().alias("_null"),
            )
            for c in cols
        ]
    )
    estimate = F.approx_count_distinct(F.when(~F.col("_null"), F.col("_hash")), rsd) + F.max(
        F.col("_null").cast("long")
    )
    estimates = (
        df.select(F.inline(pairs))
        .groupBy("column_name")
        .agg(estimate.alias("approx_distinct_count"))
    )
    # A table without rows still has its columns, each with no value.
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    return names.join(estimates, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct_count", F.lit(0)).cast("long").alias("approx_distinct_count")
    )


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns holding a single value throughout: every row the same value, or
    every row NULL. One value plus some NULLs is not constant, and a table
    without rows has no constant column.

    Decided from the minimum, maximum and NULL count of each column, which
    needs no shuffle of distinct values.
    """
    cols = list(columns) if columns is not None else df.columns
    structs = []
    for c in cols:
        nulls = F.count_if(F.col(c).isNull())
        values = F.count(c)
        constant = ((values == 0) & (nulls > 0)) | ((nulls == 0) & (F.min(c) == F.max(c)))
        structs.append(F.struct(F.lit(c).alias("column_name"), constant.alias("constant")))
    return (
        _one_row_per_column(df, structs)
        .filter(F.col("constant") & F.col("constant").isNotNull())
        .select("column_name")
    )


def preview(df: DataFrame, n: int = 15, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order`` (all columns by
    default, NULL first), with ``position`` 1 to ``n``.

    Planned as a top-``n`` sort: each task keeps its own first ``n`` rows, so
    only ``n`` rows per task reach the final merge.
    """
    keys = list(order) if order is not None else df.columns
    top = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
    w = Window.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def quality_rules() -> list[tuple[str, Column]]:
    """Consistency rules over delivery records: the rule's name and the
    condition a row breaks. A comparison with NULL is no violation."""
    return [
        ("null_date", F.col("date").isNull()),
        ("negative_revenue", F.col(REVENUE) < 0),
        ("revenue_without_impressions", (F.col(REVENUE) > 0) & (F.col(IMPRESSIONS) == 0)),
        ("viewable_over_measurable", F.col(VIEWABLE) > F.col(MEASURABLE)),
        ("measurable_over_total", F.col(MEASURABLE) > F.col(IMPRESSIONS)),
    ]


def quality_checks(df: DataFrame) -> DataFrame:
    """Count rows breaking each consistency rule, plus ``exact_duplicate``: rows
    minus distinct rows over all columns. One row per rule.

    One shuffle: rows are grouped by all columns, and since every rule depends
    only on the row, a group's copies break the same rules. Rows are dealt out
    before they are grouped, so a task holds the rows of one shuffle partition
    and never those of a whole file. Fractions take no part in the dealing:
    grouping counts minus zero as zero, which hashes tell apart.
    """
    rules = quality_rules()
    whole = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.FractionalType)]
    dealt = df.repartition(*whole) if whole else df
    grouped = dealt.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = grouped.agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[
            F.coalesce(F.sum(F.when(cond, F.col("_copies"))), F.lit(0)).alias(name)
            for name, cond in rules
        ],
    )
    structs = [
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("long").alias("violations"))
        for name, _ in rules
    ]
    structs.append(
        F.struct(
            F.lit("exact_duplicate").alias("rule"),
            F.coalesce(F.col("_rows") - F.col("_distinct"), F.lit(0)).cast("long").alias(
                "violations"
            ),
        )
    )
    return totals.select(F.inline(F.array(*structs)))
