"""Near duplicates: documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact. Two sets of sizes a and b with a similarity of p percent or
more differ in at most (a + b)(100 - p) / (100 + p) n-grams. Each set's n-grams
are dealt into blocks by their hash, and each block is reduced to its parity:
the exclusive or of its members' hashes. An n-gram that only one of two sets
has changes one block, so linked sets agree in all blocks but as many as they
may differ in, and it is enough to look up that many parities and one more of
each set, taken in an order that all sets share. Blocks with most members come
first: they are the least likely to agree by chance.

How many blocks there are depends on the band of sizes; sets near an edge of a
band are also looked up in the blocks of that edge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm import runs, words
from adlytics.llm.components import connected_components

BAND = 4
#: Longs in the parity sketch of a whole set.
SKETCH = 8
#: Signatures that a row takes along into the last comparison, at most.
FEW = 64
#: Nodes are compared with the best linked ones again if one in so many comparisons found a link.
WORTHWHILE = 3


def shingle_set(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of `n` words; of all words if fewer; none without words."""
    return words.distinct(words.ngram_hashes(words.word_hashes(text), n))


def fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a set of hashes."""
    total = shingles.sum(dtype=np.uint64, keepdims=True) ^ np.uint64(len(shingles))
    return int(words.mixed(total).view(np.int64)[0])


def may_differ(size, percent: int):
    """The most n-grams in which a set of `size` differs from any set it links with."""
    return (size + 100 * size // percent) * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def block_limits(blocks: int) -> np.ndarray:
    """The smallest hash of each block; blocks are equal ranges of hashes."""
    return np.array([-(-(i << 64) // blocks) for i in range(blocks)], np.uint64)


def tables(size: int, percent: int) -> list[tuple[int, int]]:
    """(name, number of blocks) of each group of sets that a set of `size` is compared in."""
    low = BAND
    while low * BAND <= size:
        low *= BAND
    found = [(low, 3 * low * BAND // 10)]
    for edge in (low, low * BAND):
        if edge * percent <= 100 * size and size * percent <= 100 * (edge - 1):
            found.append((-edge, 3 * edge * 100 // percent // 10))
    return [(name, max(4, blocks)) for name, blocks in found]


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Block parities by which a set meets every other set that it links with.

    Links between equal sets are left out; their fingerprints show them.
    """
    needed = may_differ(len(shingles), percent) + 1
    found = []
    for name, blocks in tables(len(shingles), percent) if needed > 1 else ():
        for attempt in range(64):
            salt = np.uint64((name * 64 + attempt) * int(words.BASE) % (1 << 64))
            dealt = np.sort(shingles * (salt | np.uint64(1))) if attempt else shingles
            starts = np.append(np.searchsorted(dealt, block_limits(blocks)), len(dealt))
            filled = np.flatnonzero(starts[1:] != starts[:-1])
            members = np.minimum((starts[1:] - starts[:-1])[filled], 255).astype(np.uint64)
            parity = words.mixed(np.bitwise_xor.reduceat(dealt, starts[filled]) + salt)
            # The count leads, so sorting puts the fullest blocks first in every set.
            keys = np.sort((np.uint64(255) - members << np.uint64(56)) | (parity >> np.uint64(8)))
            found.append(keys[:needed])
            # Too few filled blocks could all differ: sets of which that holds meet in another dealing.
            if len(keys) >= needed:
                break
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def sketch(shingles: np.ndarray) -> bytes:
    """A bit for each hash modulo the sketch's length, flipped once per member.

    Two sketches differ in at most as many bits as their sets in members.
    """
    flipped = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(flipped.astype(bool)).view(np.int64)


def document_sets(docs: DataFrame, n: int) -> DataFrame:
    """`doc_id` and `row` of each document, `n_shingles` and `node`, the fingerprint of its set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, rows in runs.slices(batches):
            found = [shingle_set(t, n) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(rows, pa.int64()),
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array([fingerprint(s) if len(s) else None for s in found], pa.int64()),
                ],
                ["doc_id", "row", "n_shingles", "node"],
            )

    return docs.mapInArrow(sets, "doc_id long, row long, n_shingles long, node long")


def meetings(docs: DataFrame, n: int, signed: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Pairs `a` < `b` of nodes: each node with the smallest one of every signature it shares.

    Nodes that share a signature within a slice of a task are paired there, and
    only the smallest goes on, so a signature that many documents hold costs the
    shuffle one row per slice.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in runs.slices(batches, text=0):
            sets = {fingerprint(s): s for t in texts if len(s := shingle_set(t, n))}
            found = [signed(s) for s in sets.values()]
            if not found:
                continue
            nodes = np.repeat(np.fromiter(sets, np.int64), [len(x) for x in found])
            keys = np.concatenate(found)
            order = np.lexsort((nodes, keys))
            keys, nodes = keys[order], nodes[order]
            first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
            least = nodes[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
            pairs = np.unique(np.stack([least[~first], nodes[~first]]), axis=1)
            pairs = pairs[:, pairs[0] != pairs[1]]
            spread = words.mixed((pairs[0] ^ pairs[1]).view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([keys[first].view(np.int64), spread])),
                    pa.array(np.concatenate([nodes[first], pairs[1]])),
                    pa.concat_arrays([pa.nulls(int(first.sum()), pa.int64()), pa.array(pairs[0])]),
                ],
                ["signature", "node", "met"],
            )

    rows = docs.select("text").mapInArrow(paired, "signature long, node long, met long")
    same = Window.partitionBy("signature").orderBy(F.col("met").asc_nulls_first(), "node")
    return (
        rows.select("node", F.coalesce("met", F.first("node").over(same)).alias("a"))
        .where("a <> node")
        .groupBy("a", F.col("node").alias("b"))
        .agg(F.count("*").alias("shared"))
    )


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of `pairs` for whose nodes `a` and `b` the sets, compared member by member, are similar enough."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    columns = pairs.columns
    first = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    second = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    return pairs.join(first, "b").join(second, "a").select(*columns, "x", "y").mapInArrow(
        compared, ", ".join(f"{c} long" for c in columns)
    )


def regrouped(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels of all nodes once `links` have joined the groups `low` and `high`.

    Only groups that are joined are walked through, each as one node.
    """
    groups = connected_components(links.select(F.col("low").alias("a"), F.col("high").alias("b")).distinct())
    moved = labels.join(groups.select(F.col("node").alias("label"), F.col("label").alias("now")), "label", "left")
    added = groups.join(labels, "node", "left_anti")
    return runs.stored(moved.select("node", F.coalesce("now", "label").alias("label")).unionByName(added))


def ordered(pairs: DataFrame) -> DataFrame:
    """The distinct pairs of two nodes `x` and `y`, as `a` < `b`, and of their labels, as `low` < `high`."""
    nodes, labels = ("x", "y"), ("label_x", "label_y")
    return pairs.select(
        F.least(*nodes).alias("a"), F.greatest(*nodes).alias("b"), F.least(*labels).alias("low"), F.greatest(*labels).alias("high")
    ).distinct()


def contested(sets: DataFrame, links: DataFrame, labels: DataFrame) -> DataFrame:
    """`signature`, `node` and `label` of the nodes of signatures that several groups share.

    Each comes with the signature's best linked node, the `hub`, and its `hub_label`.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    held = sets.select("node", "signatures").join(labels, "node", "left").join(degrees, "node", "left").select(
        F.explode("signatures").alias("signature"),
        "node",
        F.coalesce("label", "node").alias("label"),
        F.coalesce("degree", F.lit(0)).alias("degree"),
    )
    best = F.max(F.struct("degree", F.col("node").alias("hub"), F.col("label").alias("hub_label"))).alias("best")
    hubs = held.groupBy("signature").agg(best, F.min("label").alias("low"), F.max("label").alias("high"))
    hubs = hubs.where("low <> high").select("signature", "best.hub", "best.hub_label")
    return held.drop("degree").join(hubs, "signature")


def similar_groups(
    docs: DataFrame, signed: Callable[[np.ndarray], np.ndarray], n: int, percent: int, id_col: str, text_col: str
) -> DataFrame:
    """Groups the documents whose sets share a signature and are similar enough, member by member.

    `signed` gives the signatures of a set of hashes. Every two sets that share
    one are compared, unless links with others have joined them before.
    Returns the columns of `near_duplicates`.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    members = runs.stored(document_sets(docs, n))
    met = runs.stored(meetings(docs, n, signed))
    wanted = met.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    owners = members.groupBy("node").agg(F.min("row").alias("row")).join(wanted, "node", "left_semi")

    def kept_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in runs.slices(batches, text=0):
            sets = {fingerprint(s): s for t in texts if len(s := shingle_set(t, n))}
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(sets.keys(), pa.int64()),
                    pa.array([len(s) for s in sets.values()], pa.int64()),
                    pa.array([s.tobytes() for s in sets.values()], pa.binary()),
                    pa.array([sketch(s) for s in sets.values()], pa.list_(pa.int64())),
                    pa.array([signed(s).view(np.int64) for s in sets.values()], pa.list_(pa.int64())),
                ],
                ["node", "size", "shingles", "sketch", "signatures"],
            )

    schema = "node long, size long, shingles binary, sketch array<long>, signatures array<long>"
    texts = docs.join(owners.select("row"), "row", "left_semi").select("text")
    sets = runs.stored(texts.mapInArrow(kept_sets, schema))

    # Most links are found between each node and the one it meets most often.
    most = F.min(F.struct(-F.col("shared"), "a")).alias("most")
    tried = runs.stored(met.groupBy("b").agg(most).select("most.a", "b"))
    links = runs.stored(linked(tried, sets, percent))
    labels = connected_components(links)

    # Then with the best linked node of each signature that nodes of several groups share,
    # for as long as that joins many of them.
    worthwhile = True
    while worthwhile:
        outside = contested(sets, links, labels).where("label <> hub_label")
        pairs = outside.selectExpr("node AS x", "hub AS y", "label AS label_x", "hub_label AS label_y")
        pairs = runs.stored(ordered(pairs).join(tried, ["a", "b"], "left_anti"))
        found = runs.stored(linked(pairs, sets, percent))
        tried = tried.unionByName(pairs.select("a", "b"))
        joined = found.count()
        if joined:
            links = links.unionByName(found.select("a", "b"))
            labels = regrouped(labels, found)
        worthwhile = WORTHWHILE * joined >= pairs.count() > 0

    # Nodes outside the hub's group are then compared with all others of the signature, but for pairs that their sketches
    # or sizes rule out. Sets with few signatures bring them all, and such a pair meets in the first one that it shares.
    few = F.when(F.size("signatures") <= FEW, F.col("signatures")).alias("all")
    held = runs.stored(contested(sets, links, labels)).join(sets.select("node", "size", "sketch", few), "node")
    columns = ("node", "label", "hub_label", "size", "sketch", "all")
    left, right = (
        rows.select("signature", *[F.col(c).alias(f"{c}_{s}") for c in columns])
        for rows, s in ((held.where("label <> hub_label"), "a"), (held, "b"))
    )
    first_shared = F.array_min(F.array_intersect("all_a", "all_b")) == left.signature
    apart = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH)), F.lit(0))
    rest = left.join(
        right,
        (left.signature == right.signature)
        & F.expr("label_a < label_b OR label_a > label_b AND label_b = hub_label_a")
        & (apart * (100 + percent) <= F.expr("size_a + size_b") * (100 - percent))
        & (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        & F.coalesce(first_shared, F.lit(True)),
    )
    rest = ordered(rest.selectExpr("node_a AS x", "node_b AS y", "label_a AS label_x", "label_b AS label_y"))
    found = runs.stored(linked(rest, sets, percent))
    if not found.isEmpty():
        labels = regrouped(labels, found)

    grouped = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    names = grouped.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(names, "label", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicates(
    docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For every row of `docs` the group of near duplicates it belongs to.

    A document's set holds the hashes of its distinct runs of `n` words, or of
    the whole sequence if it has fewer; words are separated by ASCII blanks and
    A-Z count as a-z. Two documents link when the intersection of their sets is
    at least `percent` percent of the union. Returns `doc_id`, `n_shingles` and
    `component_id`, the smallest id that links reach from the document.

    Null, empty and blank texts have an empty set and link with nothing. Equal
    sets are one node of the graph, however many documents have them. Rows with
    a null id take part in the groups but never name them; repeated rows come
    back repeated, and an empty table gives no rows.
    """
    return similar_groups(docs, lambda shingles: signatures(shingles, percent), n, percent, id_col, text_col)
