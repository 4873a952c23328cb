"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from adlytics.llm import spelling


def one_edit(a, b):
    """Whether exactly one letter is inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same:] == b[same + 1 :] if len(a) < len(b) else a[same + 1 :] == b[same + 1 :]


def expected(words, min_letters=6, min_count=5, ratio=5):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in forms.items() if counts[v] >= ratio * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def found(spark, words, **limits):
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    return [tuple(r) for r in spelling.spelling_variants(rows, **limits).collect()]


def test_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    words = ["spelling"] * 900 + ["speling"] * 100 + ["speing"] * 20  # one form leads to the next
    for _ in range(60):
        word = "".join(draw.choice("abcdeéÿ") for _ in range(draw.randint(5, 9)))
        words += [word] * draw.choice([3, 6, 40, 300])
        for _ in range(8):
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", "a", "é"]) + word[at + draw.randint(0, 1) :]
            words += [word] * draw.choice([1, 5, 8, 30])
    rows = found(spark, words)
    assert len(rows) == len(set(rows)) and set(rows) == expected(words)
    assert any(r[1] != r[2] for r in rows if r[1])


def test_odd_words(spark):
    long = "ab" * 20_000
    words = ["letter"] * 30 + ["leter"] * 2 + ["lettter", "leetter"] * 1 + [None, ""] * 6 + [long] * 2 + [long + "a"] * 10
    assert set(found(spark, words, min_count=1)) == expected(words, min_count=1)
    assert found(spark, []) == []


def test_words_of_documents(spark):
    texts = ["The LETTERS, l'éternité × naïveté! abc÷defg", None, "", "short x1letters2 ÀÉÎÕÜÿ", "no"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = [(r.doc_id, r.word) for r in spelling.document_words(docs).collect()]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = [(i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(rows) == sorted(r for r in runs if len(r[1]) >= 6)
