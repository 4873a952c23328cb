"""MinHash groups against a comparison of all pairs of documents."""

import random
from itertools import combinations

import numpy as np

from adlytics.llm import minhash, runs


def groups(texts):
    """The smallest id that links reach from each document."""
    sets = {i: {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} for i, t in texts.items() if (w := (t or "").lower().split())}
    label = {i: i for i in texts}
    for i, j in combinations(sets, 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
            old, new = sorted((label[i], label[j]), reverse=True)
            label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_equals_a_comparison_of_all_pairs(spark):
    draw, texts = random.Random(5), {}
    for base in range(30):
        words = [draw.choice("abcdefghijklmnop") * draw.randint(1, 4) for _ in range(draw.choice([1, 2, 8, 60, 300]))]
        for copy in range(12):
            changed = [w if draw.random() > copy / 200 else "other" for w in words]
            texts[100 * base + copy] = " ".join(changed)
    texts |= {9001: None, 9002: "", 9003: " \t", 9004: "ONE", 9005: "one"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in minhash.minhash_duplicates(docs).collect()} == groups(texts)


def test_close_signatures_share_a_key():
    random_ = np.random.default_rng(0)
    for _ in range(200):
        chunks = random_.integers(0, 256, (minhash.CHUNKS, minhash.VALUES)).astype(np.uint64)
        other = chunks.ravel().copy()
        at = random_.choice(len(other), 2 * minhash.CHUNKS - 1, replace=False)
        other[at] ^= np.uint64(1)
        keys = [minhash.keys_of(c) for c in (chunks, other.reshape(chunks.shape))]
        assert np.intersect1d(*keys).size


def test_links_through_documents_without_an_id(spark):
    words = [f"w{i}" for i in range(100)]
    first, between, last = (" ".join(words[: 100 - 9 * k]) for k in range(3))
    docs = spark.createDataFrame([(5, first), (None, between), (3, last), (None, "alone here")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in minhash.minhash_duplicates(docs, percent=88).collect()}
    assert found == {(5, 3), (None, 3), (3, 3), (None, None)}


def test_a_large_group_with_texts_at_its_edge_takes_few_steps(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"w{draw.randint(0, 10**6)}" for _ in range(150)]
    texts = {i: " ".join(w if draw.random() > (i % 8) / 80 else f"x{draw.randint(0, 10**6)}" for w in words) for i in range(400)}
    steps, stored = [], runs.stored
    monkeypatch.setattr(runs, "stored", lambda df: steps.append(df) or stored(df))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in minhash.minhash_duplicates(docs).collect()} == groups(texts)
    assert len(steps) <= 22
