"""Exact duplicates: which document of each group of equal texts stays."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs
from adlytics.llm.line_dedup import lower_ascii


def frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Candidates for the most frequent values of the `digest` column.

    Each task keeps a Misra-Gries summary of at most `counters` values, so a
    value is undercounted by at most 1/`counters` of the rows. Every value
    held by more than 2/`counters` of all rows is among the candidates, and
    there are fewer than `counters` of them.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = held.add(batch["digest"].value_counts(), fill_value=0)
            if len(held) > counters:
                held = held - held.nlargest(counters + 1).iloc[-1]
                held = held[held > 0]
        if len(held):
            yield pd.DataFrame({"digest": held.index, "seen": held.to_numpy("int64")})

    total = digests.count()
    return (
        digests.select("digest")
        .mapInPandas(summarise, "digest binary, seen long")
        .groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") > total / counters)
        .select("digest")
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = 2000
) -> DataFrame:
    """For every row of `docs`: the document that stays for its text.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. Of equal texts the one with the largest id stays. Returns
    `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`, one row per
    input row, and no rows for an empty table.

    Only ids and digests are shuffled, never texts. Digests held by a large
    share of the rows are found first and their exact count and largest id
    broadcast (fewer than `counters` rows), which settles their rows without a
    shuffle; so no shuffled group can hold more than 2/`counters` of all rows.

    Rows that repeat an id and a text are one document: all are kept, or none.
    Null ids are smaller than any other; a group of only null ids keeps null.
    """
    digests = runs.stored(
        docs.select(
            F.col(f"`{id_col}`").alias("doc_id"),
            F.unhex(F.sha2(lower_ascii(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))), 256)).alias("digest"),
        )
    )
    group = [F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    candidates = F.broadcast(frequent_digests(digests, counters))
    winners = runs.stored(digests.join(candidates, "digest", "left_semi").groupBy("digest").agg(*group))

    settled = digests.join(F.broadcast(winners), "digest")
    others = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    sizes = others.groupBy("digest").agg(*group)
    return settled.unionByName(others.join(sizes, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
