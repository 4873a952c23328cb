"""How far each day's arriving records differ from all that arrived before.

Everything is worked out from counts of values per arrival day, so the records
are read once and repeated values cost nothing more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.storage import new_run_dir

DAY, NAME = "arrival_day", "column_name"


def value_counts(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """`arrival_day`, `column_name`, `value` and `n`, how many of the day's records hold it.

    `slice` numbers ranges of columns and values in ascending order; equal values
    of a column share one.
    """
    values = [F.struct(F.lit(c).alias(NAME), F.col(c).cast("double").alias("value")) for c in columns]
    pairs = records.select(F.to_date("arrived_at").alias(DAY), F.inline(F.array(*values)))
    counts = pairs.groupBy(DAY, NAME, "value").agg(F.count("*").alias("n"))
    return counts.repartitionByRange(NAME, "value").withColumn("slice", F.spark_partition_id())


def day_totals(counts: DataFrame) -> DataFrame:
    """Per arrival day, but for the first, and column: `records` and `filled` (not NULL) ones, and those of all earlier days."""
    filled = F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0))
    totals = counts.groupBy(DAY, NAME).agg(F.sum("n").alias("records"), filled.alias("filled"))
    before = Window.partitionBy(NAME).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    earlier = [F.sum(c).over(before).alias(f"earlier_{c}") for c in ("records", "filled")]
    return totals.select("*", *earlier).where("earlier_records is not null")


def mix_shift(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Half the summed differences between the shares that each value, NULL included, has of the two sides.

    Both sides' shares add up to 1, so that is the sum of what values of the day
    have gained, and values that the day lacks need no rows.
    """
    before = Window.partitionBy(NAME, "value").orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    seen = counts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    gained = F.col("n") / F.col("records") - F.col("earlier") / F.col("earlier_records")
    return seen.join(totals, [DAY, NAME]).groupBy(DAY, NAME).agg(F.sum(F.greatest(gained, F.lit(0.0))).alias("shift"))


def places(counts: DataFrame) -> DataFrame:
    """For each value of a day, how many values are below it and at most it, on the day (`own_`) and on earlier ones (`earlier_`).

    Days are paired in stretches of 1, 2, 4 and so on; each earlier day lies in the
    first half of exactly one pair that has the day in its second half. So every
    row is counted once per doubling, not once per later day. Running counts are
    taken within slices and go on from the totals of the slices before, so no task
    holds all values of a column.
    """
    span = counts.agg(F.min(DAY).alias("first"), F.max(DAY).alias("last")).first()
    levels = (span["last"] - span["first"]).days.bit_length() if span["first"] else 0
    day = F.date_diff(DAY, F.lit(span["first"]).cast("date"))

    def pairing(level: int, pair, adds, asks):
        return F.struct(F.lit(level).alias("level"), pair.alias("pair"), adds.alias("adds"), asks.alias("asks"))

    pairings = [pairing(-1, day, F.lit(True), F.lit(True))]
    for level in range(levels):
        second = F.shiftright(day, level).bitwiseAND(1) == 1
        pairings.append(pairing(level, F.shiftright(day, level + 1), ~second, second))
    paired = counts.select("*", F.inline(F.array(*pairings))).withColumn("adding", F.when(F.col("adds"), F.col("n")).otherwise(0))

    group = [NAME, "level", "pair"]
    slices = paired.groupBy(*group, "slice").agg(F.sum("adding").alias("held"))
    earlier_slices = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(*group, "slice", F.coalesce(F.sum("held").over(earlier_slices), F.lit(0)).alias("start"))

    within = Window.partitionBy(*group, "slice")
    running = within.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy(*group, "slice", "value")
    placed = paired.select(
        DAY, *group, "slice", "value", "asks",
        F.sum("adding").over(running).alias("upto"), F.sum("adding").over(equal).alias("equal"),
    ).where("asks")
    placed = placed.join(starts, [*group, "slice"]).withColumn("upto", F.col("upto") + F.col("start"))
    sides = {"own": F.col("level") == -1, "earlier": F.col("level") >= 0}
    sums = []
    for side, chosen in sides.items():
        for name, value in (("upto", F.col("upto")), ("below", F.col("upto") - F.col("equal"))):
            sums.append(F.sum(F.when(chosen, value).otherwise(0)).alias(f"{side}_{name}"))
    return placed.groupBy(DAY, NAME, "value").agg(*sums)


def size_shift(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The largest difference between the shares of both sides' numbers that are at most some number; NULL if a side has none.

    The day's share only grows at its own values, so the difference is largest at
    one of them or just below it.
    """
    at = places(counts.where("value is not null")).join(totals, [DAY, NAME])

    def share(count: str, of: str):
        return F.try_divide(F.col(count), F.col(of))

    ahead = share("own_upto", "filled") - share("earlier_upto", "earlier_filled")
    behind = share("earlier_below", "earlier_filled") - share("own_below", "filled")
    return at.groupBy(DAY, NAME).agg(F.max(F.greatest(ahead, behind)).alias("shift"))


def arrival_drift(records: DataFrame, ids: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Each arrival day's records against those of all earlier arrival days, column by column.

    `records` has `arrived_at` and the columns named. Returns a row per day, the
    first one excepted, and column: `records`, `null_share`, `earlier_null_share`
    and `shift`, from 0 (alike) to 1. `ids` are compared by how often each value
    occurs, `measures` by how their sizes are spread.
    """
    spark = records.sparkSession
    path = new_run_dir(spark, "value_counts")
    written = value_counts(records, [*ids, *measures])
    written.write.parquet(path)
    counts = spark.read.schema(written.schema).parquet(path)
    totals = day_totals(counts)
    shifts = mix_shift(counts.where(F.col(NAME).isin(*ids)), totals).unionByName(
        size_shift(counts.where(F.col(NAME).isin(*measures)), totals)
    )
    return totals.join(shifts, [DAY, NAME], "left").select(
        DAY, NAME, "records",
        ((F.col("records") - F.col("filled")) / F.col("records")).alias("null_share"),
        ((F.col("earlier_records") - F.col("earlier_filled")) / F.col("earlier_records")).alias("earlier_null_share"),
        "shift",
    )
