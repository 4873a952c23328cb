"""Near duplicates by MinHash signatures, which are searched within a distance.

A signature holds, for each of many orders of all n-grams, eight bits of the
document's first n-gram. Two documents differ in each value with a probability
of one minus their similarity, so similar ones have signatures a small distance
apart. Signatures are split into chunks. If two differ in fewer than twice as
many values as there are chunks, one chunk differs in one value at most, so the
documents meet when every chunk is looked up with each of its values left out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from adlytics.llm import words
from adlytics.llm.near_duplicates import similar_groups

CHUNKS = 8
#: Values in a chunk; those but one fill six bytes of a key.
VALUES = 7
#: N-grams hashed at a time, which bounds the memory that a long text takes.
AT_ONCE = 1 << 14
#: Odd factors, each of which puts the hashes of n-grams into another order.
ORDERS = words.mixed(np.arange(1, CHUNKS * VALUES + 1, dtype=np.uint64) * words.BASE) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Eight bits for each order, from the smallest hash in that order; in rows by chunk."""
    least = [(ORDERS[:, None] * shingles[i : i + AT_ONCE]).min(axis=1) for i in range(0, len(shingles), AT_ONCE)]
    return (words.mixed(np.min(least, axis=0)) >> np.uint64(56)).reshape(CHUNKS, VALUES)


def keys_of(chunks: np.ndarray) -> np.ndarray:
    """A key for each chunk of a signature and each value of it left out."""
    keys = np.arange(CHUNKS * VALUES, dtype=np.uint64).reshape(CHUNKS, VALUES)
    for place in range(VALUES - 1):
        # The key without value k holds the values before k, then those after it.
        keys = keys << np.uint64(8) | chunks[:, place + (place >= np.arange(VALUES))]
    return keys.ravel()


def minhash_duplicates(
    docs: DataFrame, n: int = 2, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every row of `docs` the group of near duplicates it belongs to.

    Works on sets of runs of `n` words like `near_duplicates`, and returns the
    same columns, also for null, empty and repeated rows. Documents are compared
    if their signatures differ in fewer than 16 of 56 values, and by chance also
    beyond: of pairs with a similarity of exactly 80 percent, one in a thousand is
    missed, and fewer of closer ones. Links are confirmed on the full sets, so no
    group is joined by chance.
    """
    return similar_groups(docs, lambda shingles: keys_of(signature(shingles)), n, percent, id_col, text_col)
