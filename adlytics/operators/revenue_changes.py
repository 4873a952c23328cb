"""What is behind a change in revenue."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.columns import DATE, ID_COLUMNS, IMPRESSIONS, REVENUE

DRIVERS = ("site_id", "ad_type_id", "advertiser_id", "monetization_channel_id")
#: Revenue is compared in units of its sixth decimal, in which sums are exact.
UNIT = 1_000_000


def change_drivers(clean: DataFrame, columns: Sequence[str] = DRIVERS, days: int = 7) -> DataFrame:
    """Per value of each of `columns`, the change in revenue between the last `days` days and as many before.

    The change is split: `volume_effect` is what more or fewer impressions would
    have brought at the old price, `price_effect` the rest. Both are null for
    values without impressions before. Every column explains the same total.
    """
    dated = clean.where(F.col(DATE).isNotNull())
    age = F.datediff(dated.agg(F.max(DATE)).scalar(), F.col(DATE))
    # Summed by all columns first, so that only sums are repeated for each of them.
    sums = {"impressions": IMPRESSIONS, "revenue": REVENUE}
    recent = dated.withColumn("_age", age).where(F.col("_age") < 2 * days)
    weeks = recent.groupBy(*columns, (F.col("_age") < days).alias("_current")).agg(*[F.sum(m).alias(n) for n, m in sums.items()])
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in columns]))

    def total(name: str, current: bool) -> Column:
        prefix, zero = ("current_" if current else "previous_"), F.lit(0 if name == "impressions" else 0.0)
        return F.coalesce(F.sum(F.when(F.col("_current") == current, F.col(name))), zero).alias(prefix + name)

    found = weeks.select("_current", *sums, values).groupBy("dimension", "value").agg(
        *[total(name, current) for name in sums for current in (False, True)]
    )
    change = F.col("current_revenue") - F.col("previous_revenue")
    price = F.try_divide(F.col("previous_revenue"), F.col("previous_impressions").cast("double"))
    volume = (F.col("current_impressions") - F.col("previous_impressions")) * price
    return found.withColumns({"revenue_change": change, "volume_effect": volume, "price_effect": change - volume})


def drop_causes(clean: DataFrame, columns: Sequence[str] = ID_COLUMNS, share: int = 80, days: int = 7) -> DataFrame:
    """For each date that earned less than the one `days` before, the smallest combination of ids behind the drop.

    A combination gives one to three of `columns` a value each (null is one). Of
    those that lost at least `share` percent of the date's drop, the one with the
    fewest records on both dates is the cause; then the one that lost most, has
    fewest columns, and comes first in their order and that of their values.
    Returns `date`, `revenue_drop`, `combination`, `combination_rows` and
    `combination_drop`, the last three null if no combination qualifies.

    What a combination earned before, and any negative revenue since, bounds the
    drop of all its refinements. So values below the bound are left out before
    combinations are built. `clean` is read several times, so it should be a
    written table.
    """
    money = F.coalesce(F.round(F.col(REVENUE) * UNIT).cast("long"), F.lit(0))
    dated = clean.where(F.col(DATE).isNotNull()).select(DATE, *columns, money.alias("money"))
    # What a date earned counts against its own drop and towards that of the date `days` later.
    sides = F.inline(F.array(F.struct(F.col(DATE), (-F.col("money")).alias("lost")), F.struct(F.date_add(DATE, days).alias(DATE), F.col("money").alias("lost"))))
    daily = dated.groupBy(DATE).agg(F.sum("money").alias("money")).select(sides)
    drops = daily.groupBy(DATE).agg(F.sum("lost").alias("drop"), F.count("*").alias("dates")).where("dates = 2 AND drop > 0").drop("dates")

    rows = dated.select(*columns, sides).join(F.broadcast(drops), DATE)
    enough = F.sum(F.greatest("lost", F.lit(0))) * 100 >= share * F.first("drop")
    # Plain numbers as keys keep the tables of the joins below small, so null is told apart from zero by its bit.
    zero, day = {c: F.lit(0).cast(dated.schema[c].dataType) for c in columns}, F.unix_date(DATE)
    bits = {c: F.when(F.col(c).isNull(), 1 << (len(columns) + i)).otherwise(1 << i).cast("long") for i, c in enumerate(columns)}
    single = F.inline(F.array(*[F.struct(bits[c].alias("_bit"), F.coalesce(c, zero[c]).alias("_value")) for c in columns]))
    singles = rows.select(day.alias("_day"), "drop", "lost", single).groupBy("_day", "_bit", "_value")
    # One table serves all columns: each value has a bit for every column in which it is heavy.
    heavy = singles.agg(enough.alias("_enough")).where("_enough").groupBy("_day", "_value").agg(F.bit_or("_bit").alias("_heavy"))
    marks = []
    for place, column in enumerate(columns):
        same = (day == F.col("_day")) & (F.coalesce(column, zero[column]) == F.col("_value"))
        mark = F.when(F.col("_heavy").bitwiseAND(bits[column]) != 0, 1 << place).otherwise(0)
        rows = rows.join(heavy, same, "left").withColumn(f"_mark_{place}", mark).drop("_day", "_value", "_heavy")
        marks.append(F.col(f"_mark_{place}"))
    values = F.array(*[F.when(mark != 0, F.col(column)) for mark, column in zip(marks, columns)])
    held = rows.select(DATE, "drop", "lost", sum(marks, F.lit(0)).alias("heavy"), values.alias("values")).where("heavy != 0")
    # Records with the same values are one from here on.
    held = held.groupBy(DATE, "drop", "heavy", "values").agg(F.sum("lost").alias("lost"), F.count("*").alias("rows"))

    # Choices of columns, numbered as ties are settled: the fewest first, then in the order of the columns.
    choices = [places for size in (1, 2, 3) for places in itertools.combinations(range(len(columns)), size)]
    every = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.lit(sum(1 << p for p in places)).alias("needed"), *[
            (F.lit(places[k]) if k < len(places) else F.lit(None).cast("int")).alias(f"place_{k}") for k in range(3)
        ])
        for i, places in enumerate(choices)
    ])
    chosen = held.select("*", F.inline(every)).where(F.col("heavy").bitwiseAND(F.col("needed")) == F.col("needed"))
    picked = [F.get("values", F.col(f"place_{k}")).alias(f"value_{k}") for k in range(3)]
    sums = chosen.groupBy(DATE, "drop", "choice", *picked).agg(F.sum("lost").alias("lost"), F.sum("rows").alias("rows"))
    order = F.struct("rows", (-F.col("lost")).alias("less"), "choice", *[f"value_{k}" for k in range(3)])
    causes = sums.where(F.col("lost") * 100 >= share * F.col("drop")).groupBy(DATE).agg(F.min(order).alias("cause"))
    names = F.array(*[F.array(*[F.lit(columns[p]) for p in places]) for places in choices])[F.col("cause.choice")]
    texts = [F.concat(F.get(names, F.lit(k)), F.lit("="), F.coalesce(F.col(f"cause.value_{k}").cast("string"), F.lit("null"))) for k in range(3)]
    return drops.join(causes, DATE, "left").select(
        DATE,
        (F.col("drop") / UNIT).alias("revenue_drop"),
        F.when(F.col("cause").isNotNull(), F.concat_ws(", ", *texts)).alias("combination"),
        F.col("cause.rows").alias("combination_rows"),
        (-F.col("cause.less") / UNIT).alias("combination_drop"),
    )
