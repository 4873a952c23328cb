"""Documents that resemble a target text, drawn by importance.

The weight of a document is the ratio of its probabilities under two models of
hashed words and word pairs, one of the target and one of all documents. Adding
Gumbel noise to the logarithms and keeping the largest draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs, words

BUCKETS = 10_000
#: Keys that may be sorted in one place to find the last one kept.
SORTED = 10_000


def buckets(text: str | None) -> np.ndarray:
    """The buckets of a text's words and word pairs."""
    tokens = words.word_hashes(text)
    pairs = words.ngram_hashes(tokens, 2) if len(tokens) > 1 else tokens[:0]
    return (np.concatenate([words.ngram_hashes(tokens, 1), pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(BUCKETS, np.int64)
        for (texts,) in runs.slices(batches, text=0):
            for text in texts:
                held += np.bincount(buckets(text), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(held)], ["bucket", "seen"])

    rows = docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "bucket long, seen long")
    counts = np.zeros(BUCKETS)
    for row in rows.groupBy("bucket").agg(F.sum("seen").alias("seen")).collect():
        counts[row.bucket] = row.seen
    return counts


def kth_largest(scored: DataFrame, column: str, k: int) -> float:
    """The `k`-th largest value of `column`, found by counting ever narrower ranges of values."""
    low, high = scored.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        inside = scored.where(F.col(column).between(low, high))
        step = (high - low) / 1000
        at = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        ranges = inside.groupBy(at.alias("at")).agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b"))
        for part in sorted(ranges.collect(), key=lambda r: -r["at"]):
            if above + part.n >= k:
                break
            above += part.n
        low, high = part.a, part.b
        if part.n <= SORTED:
            values = [r[0] for r in scored.where(F.col(column).between(low, high)).select(column).collect()]
            return sorted(values, reverse=True)[k - above - 1]
    return low


def resample(
    docs: DataFrame, target: DataFrame, share: float = 0.5, seed: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every row of `docs` whether it is in a sample that resembles `target`.

    Returns `doc_id`, `log_weight`, `key` (with the noise, which depends on `seed`
    and the id alone) and `sampled`, true for the largest keys: `share` of all
    rows, rounded up, and any that tie with the last. Rows of one id share their
    noise, so repeated rows are all in or all out. Null and empty texts weigh as
    much under either model. Without target texts every weight is one. An empty
    table gives no rows.
    """
    wanted, raw = bucket_counts(target, text_col) + 1, bucket_counts(docs, text_col) + 1
    ratio = np.log(wanted / wanted.sum()) - np.log(raw / raw.sum()) if wanted.sum() > BUCKETS else np.zeros(BUCKETS)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in runs.slices(batches):
            weights = [float(ratio[buckets(t)].sum()) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(weights, pa.float64())], ["doc_id", "log_weight"])

    even = (F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.lit(-1))).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    scored = runs.stored(
        docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
        .mapInArrow(weigh, "doc_id long, log_weight double")
        .withColumn("key", F.col("log_weight") - F.log(-F.log(even)))
    )
    rows = scored.count()
    least = kth_largest(scored, "key", max(1, int(np.ceil(share * rows)))) if rows else 0.0
    return scored.withColumn("sampled", F.col("key") >= least)
