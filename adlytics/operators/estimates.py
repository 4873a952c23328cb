"""Estimating a missing amount from the prices that ids were sold at.

The price of a thousand impressions depends on who buys and what is shown, and
these ids have too many values for a column each. So each id is replaced by its
mean price over all other records (a record's own amount would give the answer
away), and a linear regression weighs these means against each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlytics.columns import IMPRESSIONS, MEASURABLE, REVENUE, VIEWABLE

PRICE_KEYS = ("order_id", "advertiser_id", "monetization_channel_id", "ad_type_id", "site_id")
#: Impressions at the common price that each id starts with, so that a rare id has no extreme mean.
PRIOR = 500.0


def volume(usual: float) -> Column:
    """A record's impressions, or what comes nearest to them."""
    return F.greatest(F.coalesce(IMPRESSIONS, MEASURABLE, VIEWABLE, F.lit(usual)).cast("double"), F.lit(0.0))


def with_prices(rows: DataFrame, known: DataFrame, keys: Sequence[str], base: float, learned: bool) -> DataFrame:
    """`rows` with the mean price of each id over the `known` records, without the row itself if it is `learned` from."""
    own_amount, own_volume = (F.col("_amount"), F.col("_volume")) if learned else (F.lit(0.0), F.lit(0.0))
    # Few ids hold most records, so the sums go to the records: dealt by id, one task would get most of them.
    for key in keys:
        sums = known.groupBy(F.col(key).alias("_id")).agg(F.sum("_amount").alias("_a"), F.sum("_volume").alias("_v"))
        amount, shown = F.coalesce("_a", F.lit(0.0)) - own_amount, F.coalesce("_v", F.lit(0.0)) - own_volume
        price = (amount + PRIOR * base) / (F.greatest(shown, F.lit(0.0)) + PRIOR)
        rows = rows.join(F.broadcast(sums), F.col(key).eqNullSafe(F.col("_id")), "left").withColumn(f"_price_{key}", price)
        rows = rows.drop("_id", "_a", "_v")
    # Who buys sets the level, and what is bought moves it up or down.
    return rows.withColumns(
        {f"_moved_{k}": F.col(f"_price_{keys[0]}") * F.col(f"_price_{k}") / base if base else F.lit(0.0) for k in keys[1:]}
    )


def estimate_amounts(
    learned: DataFrame, rows: DataFrame, name: str = "estimate", amount: str = REVENUE, keys: Sequence[str] = PRICE_KEYS
) -> DataFrame:
    """`rows` with an estimate of their `amount`, learned from the records of `learned` that have one.

    Every row gets a finite number, also with null or unknown ids or without
    impressions, unless no record has an amount; then the estimate is null.
    """
    known = learned.where(F.col(amount).isNotNull() & ~F.isnan(amount))
    usual, mean = known.agg(F.avg(IMPRESSIONS), F.avg(amount)).first()
    if mean is None:
        return rows.withColumn(name, F.lit(None).cast("double"))
    known = known.withColumns({"_amount": F.col(amount), "_volume": volume(usual or 0.0)})
    amounts, volumes = known.agg(F.sum("_amount"), F.sum("_volume")).first()
    if not volumes:
        return rows.withColumn(name, F.lit(mean))
    base = amounts / volumes
    features = [f"_price_{k}" for k in keys] + [f"_moved_{k}" for k in keys[1:]]
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    examples = with_prices(known.where("_volume > 0"), known, keys, base, True).select(
        *features, (F.col("_amount") / F.col("_volume")).alias("_price"), F.sqrt("_volume").alias("_weight")
    )
    model = LinearRegression(
        featuresCol="_features", labelCol="_price", predictionCol="_p", weightCol="_weight", regParam=1e-9
    ).fit(assembler.transform(examples))
    priced = with_prices(rows.withColumn("_volume", volume(usual or 0.0)), known, keys, base, False)
    estimated = model.transform(assembler.transform(priced))
    return estimated.select(*rows.columns, (F.col("_p") * F.col("_volume")).alias(name))


def estimate_error(rows: DataFrame, amount: str = REVENUE, parts: int = 10, keys: Sequence[str] = PRICE_KEYS) -> DataFrame:
    """How far estimates are off, on one in `parts` of the records with an amount, which are held back from learning.

    One row: `records`, `mean_error`, and `mean_error_of_average`, which the mean amount would give.
    """
    known = rows.where(F.col(amount).isNotNull())
    held = F.pmod(reduce(lambda a, b: a.bitwiseXOR(b), [F.xxhash64(c) for c in rows.columns]), F.lit(parts)) == 0
    rest = known.where(~held)
    found = estimate_amounts(rest, known.where(held), "_estimate", amount, keys)
    average = rest.agg(F.avg(amount)).scalar()
    return found.agg(
        F.count("*").alias("records"),
        F.avg(F.abs(F.col("_estimate") - F.col(amount))).alias("mean_error"),
        F.avg(F.abs(average - F.col(amount))).alias("mean_error_of_average"),
    )
