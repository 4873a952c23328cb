"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `label` for every node of `links` (columns `a` and `b`).

    The label is the smallest node that can be reached. Each pass takes the
    smallest label among the neighbours and then the label of that label, so
    the passes needed grow with the logarithm of the longest path. Labels are
    stored after each pass; a node's links are only ever reduced to their
    minimum, never gathered.
    """
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = runs.stored(links.where("a <> b").select(F.inline(ends)))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label"))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        root = labels.select(F.col("node").alias("via"), F.col("label").alias("root"))
        moved = runs.stored(
            nearer.join(root, F.col("label") == F.col("via")).select("node", "old", F.least("label", "root").alias("label"))
        )
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
