"""The hash tree against a plain statement of it."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from adlytics.llm import manifest

SCHEMA = "doc_id long, lang string, text string, row string, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root over `leaves`, and for each leaf the digests before and after it at each level."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for proof, i in zip(proofs, at, strict=True):
            start = i - i % 8
            proof.append(("".join(leaves[start:i]), "".join(leaves[i + 1 : start + 8])))
        at = [i // 8 for i in at]
        leaves = [sha("".join(leaves[i : i + 8])) for i in range(0, len(leaves), 8)]
    return (leaves or [None])[0], proofs


def expected(rows):
    """(leaf, subroot, root, proof) of each row."""
    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    def nulls_first(value):
        return (value is not None, value.encode() if isinstance(value, str) else value or 0)

    ordered = sorted(((nulls_first(r[1]), nulls_first(r[0]), leaf(r)) for r in rows))
    groups = [[r[2] for r in members] for _, members in groupby(ordered, key=lambda r: r[0])]
    trees = [tree(g) for g in groups]
    root, tops = tree([t[0] for t in trees])
    return [
        (digest, subroot, root, proof + top)
        for group, (subroot, proofs), top in zip(groups, trees, tops, strict=True)
        for digest, proof in zip(group, proofs, strict=True)
    ]


def proved(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return manifest.with_proofs(docs.withColumn("leaf", manifest.row_digest(*[F.col(c) for c in ("doc_id", "lang", "text")])))


@pytest.mark.parametrize("sizes", [(1,), (8,), (9, 1), (65, 8, 3), (530, 2, 1, 1, 1, 1, 1, 1, 1, 7)])
def test_digests_equal_a_plain_tree(spark, sizes):
    rows = [(i, "x" * k or None, f"text {i}", "extra", i) for k, size in enumerate(sizes) for i in range(size)]
    found = proved(spark, rows).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == sorted(expected(rows))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (2, "", "", "", 1), (2, "", "é" * 100_000, "a", 1), (3, "é", "same", "b", 2)]
    rows += [(4, "en", "same", "b", 2)] * 20 + [(None, "en", None, "c", 3)]
    found = proved(spark, rows)
    assert found.columns == ["doc_id", "lang", "text", "row", "place", "leaf", "subroot", "root", "proof"]
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found.collect()) == sorted(expected(rows))
    assert proved(spark, []).collect() == []


def test_a_changed_row_leads_to_another_root(spark):
    found = proved(spark, [(i, "en", f"Text {i}", "", 0) for i in range(100)])
    now = F.when(F.col("doc_id") == 7, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    found = found.select("doc_id", (manifest.folded(now, F.col("proof")) == F.col("root")).alias("same")).collect()
    assert [r.doc_id for r in found if not r.same] == [7]


def test_windows_cut_large_groups(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", 8)
    rows = [(i, "en", "", "", 0) for i in range(200)]
    assert sorted((r.leaf, r.root) for r in proved(spark, rows).collect()) == sorted((e[0], e[2]) for e in expected(rows))
