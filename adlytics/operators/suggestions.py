"""Sites that an advertiser may want, learned from who buys what."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bought_pairs(clean: DataFrame, buyer: str = "advertiser_id", item: str = "site_id") -> DataFrame:
    """Each `buyer` with each `item` it buys; `weight` grows with the logarithm of their records."""
    known = clean.where(F.col(buyer).isNotNull() & F.col(item).isNotNull())
    return known.groupBy(buyer, item).agg(F.log1p(F.count("*")).cast("float").alias("weight"))


def suggest(pairs: DataFrame, buyer: str = "advertiser_id", item: str = "site_id", factors: int = 8) -> DataFrame:
    """Every pair of a buyer and an item that isn't among `pairs`, with a `score` and its `rank` for the buyer.

    Buyers and items are described by a few factors each, fitted so that bought
    pairs score high. Equal scores rank by item.
    """
    items = pairs.select(item).distinct().count()
    if not items:
        return pairs.select(buyer, item, F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    model = ALS(
        rank=factors, maxIter=10, regParam=0.1, alpha=2.0, implicitPrefs=True, seed=1, userCol=buyer, itemCol=item, ratingCol="weight"
    ).fit(pairs)
    every = model.recommendForAllUsers(items).select(buyer, F.inline("recommendations"))
    scored = every.select(buyer, item, F.col("rating").cast("double").alias("score")).join(pairs, [buyer, item], "left_anti")
    place = F.row_number().over(Window.partitionBy(buyer).orderBy(F.desc("score"), item))
    return scored.withColumn("rank", place)


def ranking_quality(pairs: DataFrame, buyer: str = "advertiser_id", item: str = "site_id", parts: int = 10) -> DataFrame:
    """How one in `parts` of the bought pairs, held back from learning, rank against pairs not bought.

    One row: the `pairs` held back, and the `share` of comparisons with the same
    buyer's pairs not bought in which they score higher; equal scores count half.
    """
    held = F.pmod(F.xxhash64(buyer, item), F.lit(parts)) == 0
    hidden = pairs.where(held).select(buyer, item, F.lit(True).alias("hidden"))
    scored = suggest(pairs.where(~held), buyer, item).join(hidden, [buyer, item], "left")
    # A hidden pair beats the pairs not bought that rank below it.
    by_score = Window.partitionBy(buyer).orderBy("score").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy(buyer, "score")
    other = F.when(F.col("hidden").isNull(), 1).otherwise(0)
    counted = scored.withColumns(
        {"upto": F.sum(other).over(by_score), "tied": F.sum(other).over(same), "all": F.sum(other).over(Window.partitionBy(buyer))}
    ).where("hidden")
    return counted.agg(F.count("*").alias("pairs"), F.try_divide(F.sum(F.expr("upto - tied / 2")), F.sum("all")).alias("share"))
