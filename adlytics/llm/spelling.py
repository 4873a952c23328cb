"""Spelling variants: words that differ from a much more frequent word by one letter.

Letters are first reduced to a few symbols. Two words that differ by one edit
have reduced words that differ by one edit at most, and over few symbols a word
has few neighbours. So each word's whole neighbourhood is generated in reduced
form and joined with the reduced vocabulary; what meets there is compared as
written.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm import runs, words
from adlytics.llm.line_dedup import lower_ascii

#: Symbols that letters are reduced to.
SYMBOLS = 8
#: A letter as it may stand in a word.
LETTER = r"[A-Za-zÀ-ÿ]"


def document_words(docs: DataFrame, min_letters: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `word` for every run of at least `min_letters` letters in every text, with A-Z lower-cased."""
    found = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(f"{LETTER}{{{min_letters},}}"), F.lit(0))
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.explode(found).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def reduced(word: str) -> np.ndarray:
    """A number from 1 for each letter."""
    letters = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return letters * np.uint64(0x9E3779B1) % np.uint64(1 << 32) * np.uint64(SYMBOLS) // np.uint64(1 << 32) + np.uint64(1)


def reduced_hash(symbols: np.ndarray) -> np.ndarray:
    """One hash of a whole reduced word."""
    return words.mixed((symbols * words.powers(len(symbols))[0, : len(symbols)]).sum(dtype=np.uint64, keepdims=True))


def neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """The distinct hashes of a reduced word and of all words that one edit makes of it.

    Each follows from the sums before and after the edit, so a neighbour costs
    the same whatever the word's length.
    """
    n, every = len(symbols), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    power = words.powers(n + 1)[0, : n + 1]
    terms = symbols * power[:n]
    before = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
    total = before[-1]
    replaced = (total - terms)[:, None] + power[:n, None] * every
    inserted = (before + (total - before) * words.BASE)[:, None] + power[:, None] * every
    deleted = before[:-1] + (total - before[1:]) * words.INVERSE
    return words.distinct(words.mixed(np.concatenate([replaced.ravel(), inserted.ravel(), deleted])))


def vocabulary(found: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """`word`, its number of rows `n`, an `id`, and the hash `key` of its reduced form."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [reduced_hash(reduced(w)).view(np.int64)[0] for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], ["word", "n", "id", "key"])

    counts = found.groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    return counts.withColumn("id", F.xxhash64("word")).mapInArrow(keyed, "word string, n long, id long, key long")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """`word`, `n`, `other`, `other_n` for every two words that differ by exactly one edit, both ways round."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held, size = [], [], 0
            for id_, word in zip(*(batch.column(c).to_pylist() for c in ("id", "word")), strict=True):
                ids.append(id_)
                held.append(neighbourhood(reduced(word)))
                size += len(held[-1])
                if size > 1 << 20:
                    yield rows(ids, held)
                    ids, held, size = [], [], 0
            if ids:
                yield rows(ids, held)

    def rows(ids: list[int], held: list[np.ndarray]) -> pa.RecordBatch:
        repeated = np.repeat(np.array(ids, np.int64), [len(h) for h in held])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(held).view(np.int64)), pa.array(repeated)], ["key", "id"])

    around = vocabulary.select("id", "word").mapInArrow(neighbours, "key long, id long")
    met = around.join(vocabulary.select("key", F.col("id").alias("other_id")), "key").where("id <> other_id")
    others = vocabulary.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = met.select("id", "other_id").join(vocabulary.select("id", "word", "n"), "id").join(others, "other_id")
    return pairs.where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n")


def spelling_variants(found: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The vocabulary of `found` (column `word`, a row for each occurrence), with the usual form of each word.

    Takes words of at least `min_letters` letters and `min_count` occurrences.
    Two are near if exactly one letter is inserted, deleted or replaced. A word's
    `form` is the most frequent near word, of several the first in order of code
    points, if it is at least `ratio` times (more than once) as frequent; else
    null. `root` is where forms lead from the word, or the word itself. Also
    returns the occurrences `n` of the word and `form_n` of its form, and
    `n_near`, the number of near words.

    Null and empty words don't count; an empty table gives no rows. Words of any
    length are compared in full.
    """
    known = runs.stored(vocabulary(found.select("word"), min_letters, min_count))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = runs.stored(
        known.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    # A form is `ratio` times as frequent as its word, which bounds the steps to the root; each pass doubles them.
    most = forms.agg(F.max("n")).first()[0] or min_count
    steps = max(1, ceil(log(most / min_count) / log(ratio)) + 1)
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = runs.stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
