"""Each corpus job over whole small tables, against plain Python statements of its result."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlytics.llm import jobs

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in jobs.table(spark, folder, "documents").select("doc_id", "text").collect()}


def valid(kind: str, found: str) -> bool:
    number = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return 14 <= len(number) <= 19 and sum(d - 9 if d > 9 else d for d in twice) % 10 == 0
    return kind == "email" or 10 <= len(number) <= 15


def test_personal_data(spark, folder, texts):
    rows = {r.doc_id: r for r in jobs.personal_data_spans(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [
            (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
            for i, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text)
            if valid(kind, m[0])
        ]
        row, counts = rows[doc_id], Counter(s[1] for s in spans)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [counts[i] for i in range(4)]
        assert row.base_sha256 == sha(",".join(s[2] for s in sorted(spans)))
        assert {s[2] for s in spans} <= set(row.spans.split(","))


def test_common_lines(spark, folder, texts):
    keys = {i: [line.strip(BLANKS).translate(LOWER) for line in t.split("\n")] for i, t in texts.items()}
    common = Counter(k for found in keys.values() for k in set(found))
    rows = {r.doc_id: r for r in jobs.common_lines_dropped(spark, folder).collect()}
    for doc_id, text in texts.items():
        kept = [line for line, k in zip(text.split("\n"), keys[doc_id], strict=True) if not k or common[k] < 10]
        row = rows[doc_id]
        assert (row.n_lines, row.n_dropped) == (len(keys[doc_id]), len(keys[doc_id]) - len(kept))
        assert row.kept_sha256 == sha("\n".join(kept))
    assert sum(r.n_dropped for r in rows.values()) > 0


def test_tokens(spark, folder, texts):
    library = Tokenizer.from_str(jobs.vocabulary())
    for row in jobs.tokens(spark, folder).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text.translate(LOWER)].append(doc_id)
    rows = jobs.exact_duplicates(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id].translate(LOWER)
        keep = max(groups[text])
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (keep, len(groups[text]), row.doc_id == keep, sha(text))


def test_near_duplicates(spark, folder, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = [w for w in re.split(f"[{BLANKS}]+", text.translate(LOWER)) if w]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for doc_id in sorted(sets):
        shared = Counter(other for s in sets[doc_id] for other in holders[s])
        for s in sets[doc_id]:
            holders[s].append(doc_id)
        for other, n in shared.items():
            if 100 * n >= 80 * (len(sets[doc_id]) + len(sets[other]) - n):
                low, high = sorted((root(doc_id), root(other)))
                parent[high] = low
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert rows == {i: (len(s), root(i)) for i, s in sets.items()}


def test_languages(spark, folder, texts):
    langs = {r.doc_id: r.lang for r in jobs.table(spark, folder, "documents").collect()}
    rows = jobs.document_languages(spark, folder).collect()
    assert len(rows) == len(texts)
    judged = [r.lang_pred == langs[r.doc_id] for r in rows if r.held_out and langs[r.doc_id] and re.search(r"[^\W\d_]", texts[r.doc_id])]
    assert np.mean(judged) > 0.97
    assert all(r.lang_pred == "und" for r in rows if not any(map(str.isalpha, texts[r.doc_id])))


def test_toxicity(spark, folder):
    labels = {r.doc_id: r.toxic for r in jobs.table(spark, folder, "labels").collect()}
    rows = [r for r in jobs.toxic_documents(spark, folder).collect() if r.held_out and labels.get(r.doc_id) is not None]
    toxic = [r.score for r in rows if labels[r.doc_id] == 1]
    clean = [r.score for r in rows if labels[r.doc_id] == 0]
    assert np.mean([(a > b) + (a == b) / 2 for a in toxic for b in clean]) > 0.85


def test_benchmark_leaks(spark, folder, texts):
    items = {r.item_id: r.text for r in jobs.table(spark, folder, "benchmark").collect() if r.text}
    exact = {(d, i) for d, t in texts.items() for i, item in items.items() if f" {item} " in f" {t} "}
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert exact and exact <= found


def test_quality_sample(spark, folder, texts):
    quality = {r.doc_id: r.quality for r in jobs.table(spark, folder, "labels").collect()}
    rows = jobs.quality_sample(spark, folder).collect()
    assert sum(r.sampled for r in rows) == len(texts) // 2
    share = {q: np.mean([r.sampled for r in rows if quality.get(r.doc_id) == q]) for q in (0, 1)}
    assert share[1] > share[0]


def test_conversations(spark, folder):
    rows = jobs.repaired_conversations(spark, folder).collect()
    assert len(rows) == jobs.table(spark, folder, "conversations").count()
