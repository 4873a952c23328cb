"""Removal of lines that many documents share: menus, licences, notices."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs

BLANKS = " \t\n\x0b\x0c\r"
#: Common lines found without a shuffle, at most.
FREQUENT = 2000


def lower_ascii(text):
    """`text` with only A-Z lower-cased."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def line_key(line):
    """What makes two lines the same: no blanks at the ends, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """`docs` without the lines whose key occurs in at least `min_documents` documents.

    Lines are exploded and reduced to a 128-bit hash of their key, so the
    counting shuffles a few bytes per line and never text. A line counts once
    per document id, however often it stands there. The places of the most
    frequent common lines are found by a broadcast of their hashes, so no line
    crowds one task. The surviving lines are put together again in their order,
    joined by newlines.

    Keys shorter than `min_length` characters are never dropped. A null or
    empty text is one empty line and comes back as an empty text. Rows with a
    null id count together as one document; repeated rows all stay, each with
    the same lines removed. Other columns pass through, `n_lines` and
    `n_dropped` are added and replace input columns of those names. An empty
    table gives an empty result.
    """
    marked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"),
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    ).withColumn("version", F.xxhash64("text"))

    key = line_key(F.col("line"))
    lines = runs.stored(
        marked.select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
        .withColumn("key", key)
        .where(F.char_length("key") >= min_length)
        .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    common = runs.stored(
        lines.groupBy("h1", "h2", "id")
        .agg(F.count("*").alias("places"))
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("documents"), F.sum("places").alias("places"))
        .where(F.col("documents") >= min_documents)
    )
    # Each holds more than its part of all lines, so there are fewer than FREQUENT of them.
    is_frequent = F.col("places") > lines.count() / FREQUENT
    frequent = F.broadcast(common.where(is_frequent).select("h1", "h2"))
    others = common.where(~is_frequent).select("h1", "h2")
    keys = ["h1", "h2"]
    dropped = (
        lines.join(frequent, keys, "left_semi")
        .unionByName(lines.join(frequent, keys, "left_anti").join(others, keys, "left_semi"))
        .groupBy("id", "version")
        .agg(F.collect_set("pos").alias("dropped"))
        .select(F.col("id").alias("d_id"), F.col("version").alias("d_version"), "dropped")
    )
    split = marked.select("row", "id", "version", F.split("text", "\n", -1).alias("lines"))
    joined = split.join(
        dropped, F.col("id").eqNullSafe(F.col("d_id")) & (F.col("version") == F.col("d_version")), "left"
    )
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(F.array_except(places, F.col("dropped")), lambda i: F.col("lines")[i]), "\n")
    )
    added = {
        text_col: kept,
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    }
    names = [*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns]]
    return joined.select(*[added.get(c, F.col(f"row.`{c}`")).alias(c) for c in names])
