"""A hash tree over a table, by which one row proves that it belongs to an unchanged table.

The rows of each group are the leaves of a tree: runs of eight neighbours are
hashed to a parent until one node is left. These nodes are the leaves of the tree
of the whole table. A row's proof holds its neighbours on the way to the root, so
anyone who knows the root can check the row without reading the table.

Rows are numbered by one sort over all tasks, and each level is a window over
blocks of at most `BLOCK` neighbours, so no group has to fit into one task.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlytics.llm import runs

FANOUT = 8
#: Neighbours that a window sorts together; whole runs, so each node sees its siblings.
BLOCK = FANOUT**4
#: What a row adds on its way up: the digests before and after its own at each level.
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """The lowercase hex SHA-256 of a row's values, each with its length in bytes, so that none can run into the next."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that `digest` leads to by `proof`; it differs from the table's root if the row was changed."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One hash over all digests of a proof, from the leaf's siblings upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """`leaves` with their `place` in their `tree` from 0, by `order`, and the `size` of the tree."""
    columns = leaves.columns
    # The last key deals out equal rows, which would otherwise all go to one task.
    ordered = leaves.withColumn("at", F.monotonically_increasing_id()).orderBy("tree", *order, "node", "at")
    rows = runs.stored(ordered.select(*columns, F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    parts = rows.groupBy(F.col("tree").alias("of"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("of")
    parts = runs.stored(
        parts.select(
            "of",
            "part",
            (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
            F.sum("n").over(tree).alias("size"),
        )
    )
    found = rows.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (part == F.col("part")))
    return found.select(*columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """`nodes` with the digests `before` and `after` each one in its run, joined."""
    near = Window.partitionBy("tree", F.floor(F.col("place") / BLOCK)).orderBy("place")
    slot = F.col("place") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("place") + slot)
    before = [F.when(slot >= k, F.lag("node", k).over(near)).otherwise("") for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("node", k).over(near)).otherwise("") for k in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def above(nodes: DataFrame) -> DataFrame:
    """The parents of `nodes`: the first node of each run hashes the run."""
    first = with_siblings(nodes.where("size > 1")).where(F.col("place") % FANOUT == 0)
    return first.select(
        "tree",
        F.floor(F.col("place") / FANOUT).alias("place"),
        F.ceil(F.col("size") / FANOUT).alias("size"),
        F.sha2(F.concat("node", "after"), 256).alias("node"),
    )


def climbed(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees over numbered `leaves`, from the leaves up."""
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(runs.stored(above(levels[-1])))
        size = ceil(size / FANOUT)
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """`tree` and `node`, the last node of each tree."""
    return runs.stored(reduce(DataFrame.unionByName, [nodes.where("size = 1").select("tree", "node") for nodes in levels]))


def proved(levels: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The leaves, each with its whole `proof` and the other columns that `ends` has for its tree.

    `ends` holds a `proof` for the root of each `tree`. It is handed down from
    parents to children, so no join has more than eight rows to a key.
    """
    given = [c for c in ends.columns if c not in ("tree", "proof")]
    ends = ends.withColumnRenamed("tree", "of")
    upper = None
    for nodes in reversed(levels):
        own = [c for c in nodes.columns if c not in ("size", "node")]
        found = nodes.where("size = 1").join(ends, F.col("tree").eqNullSafe(F.col("of"))).select(*own, *given, "proof")
        if upper is not None:
            parents = upper.select(F.col("tree").alias("of"), F.col("place").alias("parent"), *given, F.col("proof").alias("rest"))
            step = F.array(F.struct("before", "after"))
            inner = with_siblings(nodes.where("size > 1")).join(
                parents, F.col("tree").eqNullSafe(F.col("of")) & (F.floor(F.col("place") / FANOUT) == F.col("parent"))
            )
            found = found.unionByName(inner.select(*own, *given, F.concat(step, "rest").alias("proof")))
        upper = found
    return upper


def with_proofs(docs: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """`docs` with the `subroot` of each row's group, the `root` of all rows, and the row's `proof`.

    `digest` names the column with each row's hash (see `row_digest`). Rows of a
    group stand in order of `order`, then of their hash; groups in order of
    `group`, a null group and null values first. `folded` leads from a row's hash
    and proof to the root.

    A group of one row has that row's hash as its subroot, and a table of one
    group has that group's subroot as its root. Repeated rows are leaves of their
    own. Other columns come back as they are, but for those named `subroot`,
    `root` and `proof`, which are replaced. An empty table gives no rows.
    """
    kept = [c for c in docs.columns if c not in ("subroot", "root", "proof")]
    leaves = docs.select(
        F.col(f"`{group}`").alias("tree"),
        F.col(f"`{order}`").alias("key"),
        F.col(f"`{digest}`").alias("node"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
    )
    levels = climbed(numbered(leaves, "key"))
    groups = roots(levels).select(F.lit(0).alias("tree"), "node", F.col("tree").alias("key"), F.col("node").alias("subroot"))
    upper = climbed(numbered(groups, "key"))
    end = roots(upper).select("tree", F.col("node").alias("root"), F.array().cast(PROOF).alias("proof"))
    ends = proved(upper, end).select(F.col("key").alias("tree"), "subroot", "root", "proof")
    return proved(levels, ends).select("row.*", "subroot", "root", "proof")
